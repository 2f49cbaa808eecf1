"""The default training mixture recipe. Treat these values as a starting point and adapt them to your sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.llm.mixing import Mixture, mix_sources

# Documents have no domain column, so it is derived from the source. Unlisted sources map to the default domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4", "src5"],
    "news": ["src6", "src7", "src8", "src9", "src10"],
}
DEFAULT_DOMAIN = "web"

# Unlisted languages and all sources have a weight of 1.
DOMAIN_WEIGHTS = {"web": 5, "books": 3, "news": 2}
LANGUAGE_WEIGHTS = {"en": 3}

MAX_EPOCHS = 2


def mix_by_recipe(docs: DataFrame, seed: int = 0) -> Mixture:
    """Add a ``domain`` column and sample as many tokens as ``docs`` contains, by domain, ``lang`` and ``source``."""
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    weights = {(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    weights |= {
        (domain, lang): weight
        for domain in DOMAIN_WEIGHTS
        for lang, weight in LANGUAGE_WEIGHTS.items()
    }
    docs_with_domain = docs.withColumn(
        "domain", coalesce(*domain_cases, lit(DEFAULT_DOMAIN))
    )
    return mix_sources(
        docs_with_domain,
        ["domain", "lang", "source"],
        weights,
        max_epochs=MAX_EPOCHS,
        seed=seed,
    )
