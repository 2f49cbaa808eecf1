"""Word counts over free text using Spark built-ins, Python mappers and external scripts.

A word is a maximal sequence of characters other than space, tab, CR and LF. Case and punctuation are preserved.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallyhouse.functions.text import WORD_SEPARATORS, split_words
from tallyhouse.jobs import scripts
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.commands import Command, map_reduce
from tallyhouse.operators.user_code import map_rows
from tallyhouse.plans.sizing import spread
from tallyhouse.sources.warehouse import read_table

WORD_PATTERN = re.compile(f"[^{WORD_SEPARATORS}]+")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``documents`` table."""
    text_df = spread(read_table(spark, data_dir, "documents").select("text"))
    words_df = text_df.select(explode(split_words(col("text"))).alias("word")).filter(
        "word <> ''"
    )
    return aggregate_by_keys(words_df, ["word"], cnt="count(1)")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS word FROM documents) GROUP BY word
"""


def word_count_by_scripts(
    spark: SparkSession,
    data_dir: str,
    mapper: Command | None = None,
    reducer: Command | None = None,
) -> DataFrame:
    """Count the occurrences of each word in the reviews using external mapper and reducer scripts."""

    def load_bundled(script_name: str) -> Command:
        source = (
            resources.files(scripts).joinpath(script_name).read_text(encoding="utf-8")
        )
        return Command.python(spark, source, "word STRING, cnt BIGINT")

    text_df = spread(read_table(spark, data_dir, "review_docs").select("doctext"))
    return map_reduce(
        text_df,
        mapper or load_bundled("emit_words.py"),
        reducer or load_bundled("add_counts.py"),
        ["word"],
    )


WORD_COUNT_BY_SCRIPTS_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(doctext, '[^ \t\r\n]+')) AS word FROM review_docs) GROUP BY word
"""


def count_review_words(review: tuple) -> Iterator[tuple]:
    """Yield ``(doc_id, word, count)`` for each distinct word in a review."""
    for word, count in Counter(WORD_PATTERN.findall(review.doctext or "")).items():
        yield review.doc_id, word, count


def map_reviews_to_words(
    spark: SparkSession,
    data_dir: str,
    mapper: Callable[[tuple], Iterable[tuple]] = count_review_words,
    columns: str = "doc_id BIGINT, word STRING, cnt BIGINT",
) -> DataFrame:
    """Flat-map each review to rows with the schema ``columns`` using a Python mapper; the default counts words."""
    return map_rows(spread(read_table(spark, data_dir, "review_docs")), mapper, columns)


MAP_REVIEWS_TO_WORDS_SQL = r"""
SELECT doc_id, word, count(*) AS cnt
FROM (SELECT doc_id, unnest(regexp_extract_all(doctext, '[^ \t\r\n]+')) AS word FROM review_docs) GROUP BY ALL
"""
