"""Tests for file formats, delimited text layouts and exports."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.delimited import (
    Field,
    TextLayout,
    read_delimited,
    write_delimited,
)
from tallyhouse.sources.exports import export_folder, export_local, read_local_export
from tallyhouse.sources.formats import FORMATS, read_files
from tallyhouse.sources.tables import write_table
from tallyhouse.sources.versions import replace_table
from tests.helpers import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_df,
    to_tuples,
    write_lines,
)

SCHEMA = """head STRING, n BIGINT, price DECIMAL(18,2), time TIMESTAMP_NTZ, day DATE, share DOUBLE, flag BOOLEAN,
    tail STRING"""
VALUES = [
    (
        -(2**63),
        Decimal("-9999999999999999.99"),
        datetime(2017, 10, 15, 0, 30, 0, 1),
        date(2017, 10, 15),
        1 / 3,
        True,
    ),
    (
        0,
        Decimal("0.10"),
        datetime(1969, 12, 31, 23, 59, 59),
        date(1969, 12, 31),
        1e-300,
        False,
    ),
    (None,) * 6,
]
ROWS = [(text, *values, text) for text in EDGE_CASE_TEXTS for values in VALUES]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip(spark, tmp_path, file_format):
    export_folder(make_df(spark, ROWS, SCHEMA), str(tmp_path), file_format)
    assert_same_rows(read_files(spark, str(tmp_path), SCHEMA, file_format), ROWS)


@pytest.mark.parametrize("file_format", FORMATS)
def test_single_string_column_preserves_null_and_blank_rows(
    spark, tmp_path, file_format
):
    export_folder(
        make_df(spark, zip(EDGE_CASE_TEXTS), "text STRING"), str(tmp_path), file_format
    )
    assert_same_rows(
        read_files(spark, str(tmp_path), "text STRING", file_format),
        zip(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_table_insert_and_rewrite_preserve_rows(spark, database, file_format):
    table = f"{database}.rows"
    create_table(spark, table, SCHEMA, file_format=file_format)
    write_table(make_df(spark, ROWS, SCHEMA), table)
    replace_table(spark.table(table), table)
    assert_same_rows(spark.table(table), ROWS)


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown file format"):
        export_folder(spark.range(1), str(tmp_path), "xls")


@pytest.mark.parametrize("delimiter", ["\t", "\x01", "|", ";"])
def test_delimited_text_round_trip(spark, tmp_path, delimiter):
    layout = TextLayout.lossless(SCHEMA, delimiter)
    folder = str(tmp_path / "text")
    write_delimited(make_df(spark, ROWS, SCHEMA), folder, layout)
    assert spark.read.text(folder).count() == len(ROWS)
    assert_same_rows(read_delimited(spark, folder, layout), ROWS)


def test_lossless_layout_preserves_leading_bom(spark, tmp_path):
    layout = TextLayout.lossless("text STRING")
    folder = str(tmp_path / "text")
    write_delimited(make_df(spark, [("\ufeffx",)], "text STRING"), folder, layout)
    assert to_tuples(read_delimited(spark, folder, layout)) == [("\ufeffx",)]


@pytest.mark.parametrize("delimiter", ["", "||", "\n", "\\", "-", "1", "N"])
def test_rejects_ambiguous_delimiter(delimiter):
    with pytest.raises(ValueError, match="not one character"):
        TextLayout([Field("n", "INT")], delimiter)


def test_line_validation_reports_first_matching_status(spark):
    numeric_fields = [
        Field("id", "INT", "[0-9]+", required=True),
        Field("n", "INT", "[0-9]+"),
    ]
    layout = TextLayout([*numeric_fields, Field("note", "STRING")])
    # Synthetic test data with deliberately corrupted lines.
    expected = [
        ("1\t2\tok", 1, 2, "ok", "loaded"),
        ("1\t\\N\t", 1, None, "", "loaded"),
        ("", None, None, None, "field_count"),
        ("x\t2\tok\textra", None, 2, "ok", "field_count"),
        ("\\N\tx\t\\N", None, None, None, "bad_id"),
        ("1\t\tok", 1, None, "ok", "bad_number"),
        ("1\t99999999999\tok", 1, None, "ok", "bad_number"),
        ("1\t2\u2028\tok", 1, None, "ok", "bad_number"),
    ]
    assert_same_rows(
        layout.check(make_df(spark, [row[:1] for row in expected], "line_text STRING")),
        expected,
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_folder(spark.range(100), str(tmp_path))
    export_folder(spark.range(2), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0,), (1,)])


@pytest.mark.parametrize("target", ["data", "data/source", "data/source/inner"])
def test_export_rejects_target_overlapping_its_input(spark, tmp_path, target):
    source = str(tmp_path / "data" / "source")
    spark.range(5).write.parquet(source)
    with pytest.raises(ValueError, match="the query reads"):
        export_folder(
            spark.range(1).union(spark.read.parquet(source)), str(tmp_path / target)
        )
    export_folder(spark.read.parquet(source), f"{source}_copy")
    assert spark.read.parquet(source).count() == 5


def test_local_export_writes_one_file_per_partition_and_truncates_stale_parts(
    spark, tmp_path
):
    folder = str(tmp_path / "new folder")
    export_local(spark.range(0, 1000, 1, 5), folder)
    export_local(make_df(spark, ROWS, SCHEMA).repartition(3), folder)
    assert [entry.stat().st_size > 0 for entry in sorted(Path(folder).iterdir())] == [
        True
    ] * 3 + [False] * 2
    assert_same_rows(read_local_export(spark, folder, SCHEMA), ROWS)


@pytest.mark.parametrize("export", [export_folder, export_local])
def test_export_rejects_directory_with_unrelated_files(spark, tmp_path, export):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_local_export_preserves_previous_export(spark, tmp_path):
    export_local(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        export_local(
            spark.range(9).filter("IF(id = 7, raise_error('broken'), true)"),
            str(tmp_path),
        )
    assert to_tuples(read_local_export(spark, str(tmp_path), "id BIGINT")) == [(0,)]


def test_read_delimited_strips_bom_from_first_line_only(spark, tmp_path):
    path = write_lines(tmp_path / "marked.txt", "\ufeff1", "\ufeff1")
    assert to_tuples(
        read_delimited(spark, str(path), TextLayout([Field("id", "INT", "[0-9]+")]))
    ) == [(1,), (None,)]
