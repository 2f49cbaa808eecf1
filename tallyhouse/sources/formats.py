"""Supported file formats and the reader and writer options needed for a lossless round trip."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FormatOptions:
    """Reader and writer options for a file format."""

    write: dict[str, str] = field(default_factory=dict)
    read: dict[str, str] = field(default_factory=dict)


# Spark's text formats truncate timestamps to milliseconds by default.
MICROSECOND_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_CSV_OPTIONS = {
    **MICROSECOND_TIMES,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV files store null as an empty field and the empty string as "". The reader distinguishes the two
# only if its nullValue is set to something else, so use a sentinel made of Unicode noncharacters.
_SENTINEL_TEXT = "\ufdd0\ufdd1\ufdd2"

# Plain text files can be registered as an external table, but this format is never used for writes.
TEXT_FORMAT = "text"

FORMATS = {
    "parquet": FormatOptions(),
    "orc": FormatOptions(),
    "json": FormatOptions(write=MICROSECOND_TIMES, read=MICROSECOND_TIMES),
    "csv": FormatOptions(
        write=_CSV_OPTIONS,
        read={**_CSV_OPTIONS, "multiLine": "true", "nullValue": _SENTINEL_TEXT},
    ),
}


def get_format_options(file_format: str) -> FormatOptions:
    """Return the reader and writer options for a supported format."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
    return FORMATS[file_format]


def build_file_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer for the given format. The caller sets the save mode, partitioning and path."""
    writer = df.write.format(file_format).options(
        **get_format_options(file_format).write
    )
    # In a single-column CSV, a null would be written as an empty line, which readers skip.
    return (
        writer.option("nullValue", _SENTINEL_TEXT)
        if file_format == "csv" and len(df.columns) == 1
        else writer
    )


def read_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder with an explicit schema to avoid schema inference."""
    return spark.read.load(
        folder,
        format=file_format,
        schema=schema,
        **get_format_options(file_format).read,
    )
