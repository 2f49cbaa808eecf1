"""Schema and directory layout of delivered order files.

Each delivery is a batch with an increasing batch number and one partition directory per target day:
``<root>/batch_no=<number>/dt=<day>/``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.sources.delimited import Field, TextLayout
from tallyhouse.sources.filesystem import list_partition_folders
from tallyhouse.sources.warehouse import read_table
from tallyhouse.sources.workspace import new_folder_uri

_ID_PATTERN = "-?[0-9]{1,18}"
_PRICE_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,2})?"

ORDER_FILE_LAYOUT = TextLayout(
    [
        Field("id", "BIGINT", _ID_PATTERN, required=True),
        Field("poi_id", "BIGINT", _ID_PATTERN),
        Field("city_id", "BIGINT", _ID_PATTERN),
        Field("original_price", "DECIMAL(18,2)", _PRICE_PATTERN),
        Field("remark", "STRING"),
    ]
)

DAILY_ORDERS_SCHEMA = f"{ORDER_FILE_LAYOUT.schema}, dt STRING"

DELIVERED_LINES_SQL = r"""
    SELECT line_id, batch_no, dt,
           CASE WHEN regexp_full_match(f[1], '-?\d{1,18}') THEN CAST(f[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(f[2], '-?\d{1,18}') THEN CAST(f[2] AS BIGINT) END AS poi_id,
           CASE WHEN regexp_full_match(f[3], '-?\d{1,18}') THEN CAST(f[3] AS BIGINT) END AS city_id,
           CASE WHEN regexp_full_match(f[4], '-?\d{1,16}(\.\d\d?)?')
                THEN CAST(f[4] AS DECIMAL(18,2)) END AS original_price,
           nullif(f[5], '\N') AS remark,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN id IS NULL THEN 'bad_id'
                WHEN (poi_id IS NULL AND f[2] <> '\N') OR (city_id IS NULL AND f[3] <> '\N')
                  OR (original_price IS NULL AND f[4] <> '\N') THEN 'bad_number'
                ELSE 'loaded' END AS verdict
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM order_file_lines)
"""


def unpack_deliveries(
    spark: SparkSession,
    data_dir: str,
    partition_cols: Sequence[str] = ("batch_no", "dt"),
) -> str:
    """Write the archived ``order_file_lines`` to a new directory as partitioned text files and return its URI."""
    root = new_folder_uri(spark, "deliveries")
    read_table(spark, data_dir, "order_file_lines").select(
        "line_text", *partition_cols
    ).write.partitionBy(*partition_cols).text(root)
    return root


def list_delivery_folders(spark: SparkSession, root: str) -> list[str]:
    """List the delivery directories by batch number, oldest first."""
    batch_folders = list_partition_folders(spark, root, "batch_no")
    return [batch_folders[batch_no] for batch_no in sorted(batch_folders, key=int)]


def get_latest_day_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each day to its partition directory in the latest delivery that contains it."""
    latest_by_day = {}
    for delivery_folder in list_delivery_folders(spark, root):
        latest_by_day |= list_partition_folders(spark, delivery_folder, "dt")
    return latest_by_day
