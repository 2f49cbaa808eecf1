"""Per-document report jobs. Each applies one operator, with production settings, to a corpus's ``documents``.

Texts are reported as SHA-256 digests to keep reports small and comparable across runs. Where a result can be
expressed in DuckDB, the equivalent SQL is defined next to the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallyhouse.llm.corpus import in_fold, read_corpus
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.exact import exact_duplicates
from tallyhouse.llm.jaccard import find_near_duplicate_groups
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.languages import identify_languages, train_language_profiles
from tallyhouse.llm.pii import detect_pii, train_pii_model
from tallyhouse.llm.pii_candidates import PII_KINDS
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.recipe import mix_by_recipe
from tallyhouse.llm.steps import text_or_empty, aggregate_for_join
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.texts import tokenize_column
from tallyhouse.llm.toxicity import THRESHOLD, train_toxicity_model, score_toxicity

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
  SELECT *, CASE WHEN place + 49 <= n THEN string_agg(word, ' ')
    OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS passage FROM words),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS late FROM windows),
covered AS (SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and a digest of the remaining text."""
    result = remove_repeated_passages(read_corpus(spark, data_dir), 50).withColumn(
        "words", tokenize_column(col("kept"))
    )
    n_words = when(size("removed") == 0, size("words")).otherwise(
        size(tokenize_column(col("text")))
    )
    return result.withColumn("n_words", n_words.cast("long")).select(
        "doc_id",
        "n_words",
        (col("n_words") - size("words")).alias("n_removed"),
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which member is kept."""
    digest = {"text_sha256": sha2(text_or_empty(), 256)}
    return exact_duplicates(read_corpus(spark, data_dir), carry=digest).drop("doc")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus; report byte counts and a digest of the remainder."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), 400).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        (octet_length("text") - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group: its connected component at 80% Jaccard on five-word shingles."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir)).drop("doc")


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a trigram model trained on four fifths of the corpus."""
    return score_documents(
        read_corpus(spark, data_dir), held_out=in_fold(1, 5)
    ).documents


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary language and language spans, after training on four fifths of the corpus."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    labelled = identify_languages(
        docs, train_language_profiles(docs.filter("NOT held_out"))
    )
    return labelled.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _listed(col("spans"), "lang").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the ``certain`` spans, and a list of all detected spans."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def filter_certain(spans: Column) -> Column:
        return F.filter(spans, lambda span: span.certain)

    detections = detect_pii(
        read_corpus(spark, data_dir),
        train_pii_model(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "spans", concat(*map(filter_by_kind, PII_KINDS))
    ).select(
        "doc_id",
        *(
            size(filter_certain(filter_by_kind(kind))).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(_listed(filter_certain(col("spans")), "kind"), 256).alias("base_sha256"),
        _listed(col("spans"), "kind").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and the similarity of the closest match."""
    docs = read_corpus(spark, data_dir)
    matches = find_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))
    leaks = aggregate_for_join(
        matches,
        ["doc_id"],
        item_ids=sort_array(collect_set("item_id")),
        similarity=F.max("similarity"),
    )
    columns = (
        "similarity IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "similarity",
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr("doc_id", *columns)
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents sampled by the default recipe, with one row per epoch that includes them."""
    return mix_by_recipe(read_corpus(spark, data_dir)).documents.drop("text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability under a model trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _listed(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:stop``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.stop)
        ),
        ",",
    )
