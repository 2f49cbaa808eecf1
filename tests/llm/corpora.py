"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Names of the operators' intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "start",
    "size",
    "piece",
    "anchor",
    "window",
    "chunk",
    "digest",
    "block",
    "count",
    "spans",
    "kept",
    "score",
    "epoch",
    "n_tokens",
    "leaf",
    "held_out",
    "component_id",
    "toxic",
    "_",
    "a.b",
)

EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\x00",
    "外卖 \U0001f35c café x",
    "12 34",
    "y" * 30_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns, plus columns with conflicting names."""
    df = make_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema])),
    )
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def random_text(
    seed: object,
    n_words: int,
    alphabet: str = "abcdefghiklmnoprstuw",
    vocabulary: int = 3000,
) -> str:
    """Generate a text of random words. Texts with the same ``alphabet`` share a vocabulary."""
    word_ids = random.Random(str(seed)).choices(range(vocabulary), k=n_words)
    return " ".join(
        "".join(random.Random(word_id).choices(alphabet, k=3 + word_id % 6))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        "[^ \t\n\x0b\x0c\r]+",
        re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text,
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
