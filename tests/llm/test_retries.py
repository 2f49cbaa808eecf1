"""Test that results survive retries, which may repartition, reorder and renumber rows and recompute lost shuffles."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, rand

from tallyhouse.llm import steps
from tallyhouse.llm.corpus import in_fold
from tallyhouse.llm.exact import exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows, drop_alternate_map_outputs
from tests.llm.corpora import documents, replace_random_words, random_text

TEXTS = [
    *(
        replace_random_words(random_text("original", 200), seed, seed % 4)
        for seed in range(12)
    ),
    *(
        f"{random_text(seed, 30)} {random_text('passage', 80 + seed)} {random_text(-seed, 30)}"
        for seed in range(1, 13)
    ),
    *(random_text(seed, 60) for seed in range(20, 30)),
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[12])]

OPERATORS = {
    "exact copies": exact_duplicates,
    "near copies": drop_near_duplicates,
    "repeated passages": remove_repeated_passages,
    "repeated bytes": lambda docs: remove_repeated_bytes(docs, 400),
    "trigram scores": lambda docs: score_documents(
        docs, held_out=in_fold(1, 5)
    ).documents,
    "mixing": lambda docs: mix_sources(
        docs, [col("doc_id") % 3], {("0",): 3}
    ).documents,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_deterministic_under_row_reordering_and_shuffle_loss(
    spark, as_if_large, operator
):
    original_store_in = steps._store_in
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def store_in_random_order(directory, df):
        return original_store_in(directory, df.sortWithinPartitions(rand(1)))

    rdd_ids_before = set(get_persistent_rdds())
    expected = operator(documents(spark, ROWS)).collect()
    with mock.patch.object(steps, "_store_in", store_in_random_order):
        result = operator(documents(spark, ROWS[::-1]))
    result.collect()
    drop_alternate_map_outputs(spark)
    assert_same_rows(result.collect(), expected)
    assert expected and set(get_persistent_rdds()) <= rdd_ids_before
