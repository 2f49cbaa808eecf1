"""Test the pipeline end to end on a synthetic corpus with rows for every filter stage to remove."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.steps import store
from tests.helpers import make_arrow_table, assert_same_rows, to_tuples
from tests.llm.corpora import documents, replace_random_words, random_text

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [
    *((i, random_text(i, 150)) for i in range(100, 200)),
    (None, random_text("nameless", 20_000)),
    (300, None),
]
REMOVED_BY_STAGE = {
    "toxicity": [
        (i, f"{random_text(i, 40)} nitwit {random_text(-i, 40)} nitwit")
        for i in range(400, 420)
    ],
    "exact_dedup": [(1, random_text(100, 150)), (101, random_text(101, 150)), (2, "")],
    "near_dedup": [
        (500, replace_random_words(random_text(102, 150), 0, 1)),
        (501, random_text(103, 150).upper()),
    ],
    "decontamination": [
        (600, f"{random_text(600, 80)} {BENCHMARK_ITEM} {random_text(601, 80)}")
    ],
}
ROWS = CLEAN_DOCS + [row for rows in REMOVED_BY_STAGE.values() for row in rows]


def add_metadata_columns(rows):
    languages = ["en", "de", None]
    sources = ["src0", "src1", "src7", None]
    return [
        (*row, languages[i % 3], sources[i % 4], None) for i, row in enumerate(rows)
    ]


def write_corpus(directory, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture
def corpus_dir(tmp_path):
    labels = [
        (doc_id, None, int(doc_id >= 400))
        for doc_id in [*range(110, 200), *range(400, 415)]
    ]
    return write_corpus(
        tmp_path,
        documents=add_metadata_columns(ROWS),
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = documents(
        spark, add_metadata_columns(ROWS), "lang STRING, source STRING, n_chars BIGINT"
    )
    remaining_rows = list(ROWS)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus_dir))
        for row in REMOVED_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs.dtypes == expected_dtypes
        assert_same_rows(docs.select("doc_id", "text"), remaining_rows)
    assert set(
        to_tuples(corpus_pipeline.mix(spark, docs, corpus_dir).select("epoch"))
    ) == {(0,), (1,)}


def test_run_mixes_only_clean_documents_and_removes_scratch_dirs(
    spark, corpus_dir, tmp_path
):
    # The session's shared directory may contain scratch directories from other applications.
    shared_dir = tmp_path / "shared"
    with mock.patch("tallyhouse.llm.steps.shared_folder", return_value=str(shared_dir)):
        output_rows = set(
            to_tuples(corpus_pipeline.run(spark, corpus_dir).select("doc_id", "text"))
        )
    assert output_rows <= set(CLEAN_DOCS) and len(output_rows) > len(CLEAN_DOCS) / 2
    assert shared_dir.is_dir() and not list(shared_dir.iterdir())


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
