"""Jobs that query status documents stored as JSON strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.json_values import where_json_equals, with_json_values
from tallyhouse.plans.sizing import spread
from tallyhouse.sources.warehouse import read_table

NAME_PATH = "status.person.name"


def _filter_by_name(documents: DataFrame, value: str) -> DataFrame:
    return where_json_equals(documents, "content", NAME_PATH, value, "name_text")


def json_status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status, person and person name from each document as strings."""
    paths = {
        "status_text": "status",
        "person_text": "status.person",
        "name_text": NAME_PATH,
    }
    return with_json_values(
        spread(read_table(spark, data_dir, "json_docs")), "content", paths
    ).drop("content")


JSON_STATUS_PATHS_SQL = """
SELECT id, doc ->> '$.status' AS status_text, doc ->> '$.status.person' AS person_text,
       doc ->> '$.status.person.name' AS name_text
FROM (SELECT id, TRY_CAST(content AS JSON) AS doc FROM json_docs)
"""


def json_array_subscripts(
    spark: SparkSession,
    data_dir: str,
    first_flag: str = "status.flags[0]",
    second_flag: str = "status.flags[1]",
    name_item: str = f"{NAME_PATH}[0]",
) -> DataFrame:
    """Extract array elements from each document as strings: by default the first two flags and the first name."""
    paths = {
        "first_flag": first_flag,
        "second_flag": second_flag,
        "name_item": name_item,
    }
    return with_json_values(
        spread(read_table(spark, data_dir, "json_docs")), "content", paths
    ).drop("content")


JSON_ARRAY_SUBSCRIPTS_SQL = """
SELECT id, doc ->> '$.status.flags[0]' AS first_flag, doc ->> '$.status.flags[1]' AS second_flag,
       doc ->> '$.status.person.name[0]' AS name_item
FROM (SELECT id, TRY_CAST(content AS JSON) AS doc FROM json_docs)
"""


def json_status_filter(
    spark: SparkSession, data_dir: str, value: str = "false"
) -> DataFrame:
    """Return documents whose person name equals ``value``, whether stored as a JSON boolean or a string."""
    return _filter_by_name(
        spread(read_table(spark, data_dir, "json_docs")), value
    ).drop("name_text")


JSON_STATUS_FILTER_SQL = """
SELECT id, content FROM json_docs WHERE (TRY_CAST(content AS JSON) ->> '$.status.person.name') = 'false'
"""


def preview_matching_rows(
    spark: SparkSession, data_dir: str, value: str = "false", count: int = 2
) -> DataFrame:
    """Return up to ``count`` arbitrary documents whose person name equals ``value``. The scan stops at the limit."""
    return _filter_by_name(read_table(spark, data_dir, "json_docs"), value).limit(count)
