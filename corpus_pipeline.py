"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages but the
last are filters that return a subset of their input rows unchanged. Null text is treated as empty, other nulls and
extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.recipe import mix_by_recipe
from tallyhouse.llm.steps import ScratchSpace, store
from tallyhouse.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Keeps all rows if there are no toxic examples."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id, even if that row is itself duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default mixture recipe.

    Returns one row per document and ``epoch``, with ``domain``, ``n_tokens`` and ``shuffle_key``.
    """
    return mix_by_recipe(docs).documents


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Intermediate results are deleted on return. The final result is only available until the application ends,
    so write it out to keep it.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with ScratchSpace() as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
