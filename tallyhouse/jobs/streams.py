"""Structured Streaming jobs that incrementally update tables from logs. Late data is never dropped.

Each ``follow_*`` function starts a streaming query from the ``inbox`` folder into a table, and accepts the
options of ``streaming.sinks``. Each ``stream_*`` job replays a stored log through one of these queries,
restarting it between batches, and returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.days import to_day_key, hour_start
from tallyhouse.jobs.deliveries import (
    DAILY_ORDERS_SCHEMA,
    DELIVERED_LINES_SQL,
    ORDER_FILE_LAYOUT,
    list_delivery_folders,
    unpack_deliveries,
)
from tallyhouse.jobs.entries import ORGANIC_ROWS_SQL, filter_organic_entries
from tallyhouse.jobs.measures import HIGH_REVENUE, REVENUE
from tallyhouse.jobs.payments import is_monitored_payment_event
from tallyhouse.jobs.revenue import MERCHANT_DAY_KEYS
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rewrites import deduplicate_table
from tallyhouse.plans.reuse import cached
from tallyhouse.quoting import string_literal
from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.delimited import LINE_COLUMN
from tallyhouse.sources.filesystem import list_partition_folders, list_subfolders
from tallyhouse.sources.versions import DayPartitionedTable
from tallyhouse.sources.warehouse import (
    FILE_ROW_COLUMN,
    SCHEMAS,
    read_table,
    with_file_row_index,
)
from tallyhouse.sources.workspace import create_unique_database, new_folder_uri
from tallyhouse.streaming.files import (
    read_file_stream,
    replay_arrivals,
    with_partition_value,
)
from tallyhouse.streaming.sinks import (
    append_batch,
    append_to_table,
    for_each_batch,
    upsert_aggregates,
)

N_REPLAY_BATCHES = 3


def _stage_replay_batches(
    spark: SparkSession, data_dir: str, log_name: str, phase_expr: str = "0"
) -> dict[str, list[str]]:
    """Split a stored log into batch folders in file row order, and return them keyed by the value of ``phase_expr``."""
    log_df = with_file_row_index(read_table(spark, data_dir, log_name))
    max_file_rows = log_df.selectExpr(
        f"coalesce(max({FILE_ROW_COLUMN}), 0) + 1"
    ).first()[0]
    batched = log_df.selectExpr(
        "*",
        f"{phase_expr} AS phase",
        f"{FILE_ROW_COLUMN} * {N_REPLAY_BATCHES} DIV {max_file_rows} AS part",
    )
    staging_folder = new_folder_uri(spark, log_name)
    labelled = batched.withColumn("arrival", concat_ws("-", "phase", "part")).drop(
        FILE_ROW_COLUMN, "part"
    )
    labelled.write.partitionBy("phase", "arrival").parquet(staging_folder)
    return {
        phase: list_subfolders(spark, folder)
        for phase, folder in list_partition_folders(
            spark, staging_folder, "phase"
        ).items()
    }


def _replay_log(
    spark: SparkSession,
    data_dir: str,
    log_name: str,
    follow: Callable[..., StreamingQuery],
    **options,
) -> DataFrame:
    """Replay a stored log in batches through the query started by ``follow``, and return the output table."""
    table = f"{create_unique_database(spark, 'streams')}.current"

    def run_stream(inbox: str, checkpoint: str) -> None:
        follow(spark, inbox, table, checkpoint, **options).awaitTermination()

    replay_arrivals(
        spark, _stage_replay_batches(spark, data_dir, log_name).get("0", []), run_stream
    )
    return spark.table(table)


def follow_order_files(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Stream the order files under ``inbox`` into ``table``, taking each line's partition from its ``dt=`` folder."""
    create_table(spark, table, DAILY_ORDERS_SCHEMA, partition_by=["dt"])
    lines = with_partition_value(
        read_file_stream(spark, inbox, f"{LINE_COLUMN} STRING", "text"), "dt"
    )
    return append_to_table(
        ORDER_FILE_LAYOUT.decode(lines, keep=["dt"]), table, checkpoint, **options
    )


def stream_load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files one delivery at a time, loading each line exactly once."""
    table = f"{create_unique_database(spark, 'streams')}.orders"

    def run_stream(inbox: str, checkpoint: str) -> None:
        follow_order_files(spark, inbox, table, checkpoint).awaitTermination()

    replay_arrivals(
        spark,
        list_delivery_folders(spark, unpack_deliveries(spark, data_dir)),
        run_stream,
    )
    return spark.table(table)


STREAM_LOAD_ORDER_FILES_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark, dt FROM ({DELIVERED_LINES_SQL})
"""


def follow_entries(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Stream the entry log under ``inbox`` into an append-only sink partitioned by load day."""
    create_table(spark, table, SCHEMAS["entry_events"], partition_by=["dt"])
    return append_to_table(
        read_file_stream(spark, inbox, SCHEMAS["entry_events"]),
        table,
        checkpoint,
        **options,
    )


def maintain_streamed_entries(
    spark: SparkSession, data_dir: str, pause_at: str = "2017-11-01 12:00:00"
) -> DataFrame:
    """Stream the entry log into a table, pausing once to deduplicate it and compact small files."""
    table_name = f"{create_unique_database(spark, 'streams')}.entry_events"
    stream_folder = new_folder_uri(spark, "stream")
    phase_expr = f"IF(event_time < CAST({string_literal(pause_at)} AS TIMESTAMP_NTZ), 'before', 'after')"
    batches_by_phase = _stage_replay_batches(
        spark, data_dir, "entry_events", phase_expr
    )

    def run_stream(inbox: str, checkpoint: str) -> None:
        follow_entries(spark, inbox, table_name, checkpoint).awaitTermination()

    replay_arrivals(
        spark, batches_by_phase.get("before", []), run_stream, stream_folder
    )
    table = DayPartitionedTable(spark, table_name)
    deduplicate_table(table, "log_id")
    compact(table)
    replay_arrivals(spark, batches_by_phase.get("after", []), run_stream, stream_folder)
    return table.read()


MAINTAIN_STREAMED_ENTRIES_SQL = """
SELECT DISTINCT * FROM entry_events WHERE event_time < TIMESTAMP '2017-11-01 12:00:00'
UNION ALL SELECT * FROM entry_events WHERE event_time >= TIMESTAMP '2017-11-01 12:00:00' OR event_time IS NULL
"""


def follow_payment_counts(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Upsert daily counts of all payment events and of monitored events into ``table``."""
    payments = read_file_stream(spark, inbox, SCHEMAS["payment_events"]).withColumn(
        "watched", is_monitored_payment_event()
    )
    daily_counts = aggregate_by_keys(
        payments, ["dt"], n_rows="count(1)", n_events="count_if(watched)"
    )
    create_table(spark, table, daily_counts.schema)
    return upsert_aggregates(daily_counts, table, ["dt"], checkpoint, **options)


def stream_payment_counts(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Replay the payment log as a stream and return daily counts of all events and successful monitored events."""
    return _replay_log(
        spark,
        data_dir,
        "payment_events",
        follow_payment_counts,
        state_partitions=state_partitions,
    )


STREAM_PAYMENT_COUNTS_SQL = """
SELECT dt, count(*) AS n_rows, count(*) FILTER (method = 'sendevent' AND paytype > 31 AND result = 1) AS n_events
FROM payment_events GROUP BY dt
"""


def follow_organic_entries(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Upsert organic entry counts per day and merchant into ``table``."""
    entries = filter_organic_entries(
        read_file_stream(spark, inbox, SCHEMAS["entry_events"])
    )
    counts = aggregate_by_keys(entries, ["dt", "poi_id"], n_entries="count(1)")
    create_table(spark, table, counts.schema, partition_by=["dt"])
    return upsert_aggregates(counts, table, ["dt", "poi_id"], checkpoint, **options)


def stream_organic_entries(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Replay the entry log as a stream and return daily organic (non-ad) entry counts per merchant."""
    counts = _replay_log(
        spark,
        data_dir,
        "entry_events",
        follow_organic_entries,
        state_partitions=state_partitions,
    )
    return counts.select("dt", "poi_id", "n_entries")


STREAM_ORGANIC_ENTRIES_SQL = f"""
SELECT dt, poi_id, count(*) AS n_entries FROM ({ORGANIC_ROWS_SQL}) GROUP BY ALL
"""


def follow_high_revenue(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    cities: DataFrame,
    **options,
) -> StreamingQuery:
    """Upsert merchants with high daily revenue in a city into ``table``. Refunds can remove a merchant again."""
    totals = aggregate_by_keys(
        read_file_stream(spark, inbox, SCHEMAS["order_facts"]),
        MERCHANT_DAY_KEYS,
        amount=REVENUE,
    )

    def filter_and_enrich(updated_totals: DataFrame) -> DataFrame:
        high_revenue = updated_totals.filter(f"amount > {HIGH_REVENUE}")
        return skew_join(
            high_revenue, cities.select("city_id", "city_name"), ["city_id"], "left"
        )

    create_table(
        spark, table, f"{totals.schema.toDDL()}, city_name STRING", partition_by=["dt"]
    )
    return upsert_aggregates(
        totals,
        table,
        MERCHANT_DAY_KEYS,
        checkpoint,
        present=filter_and_enrich,
        **options,
    )


def stream_high_revenue_merchants(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Replay the orders as a stream and return the merchants with high daily revenue in a city."""
    options = {
        "cities": read_table(spark, data_dir, "cities"),
        "state_partitions": state_partitions,
    }
    merchants = _replay_log(
        spark, data_dir, "order_facts", follow_high_revenue, **options
    )
    return merchants.select(*MERCHANT_DAY_KEYS, "city_name", "amount")


STREAM_HIGH_REVENUE_MERCHANTS_SQL = """
SELECT dt, city_id, poi_id, city_name, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts LEFT JOIN cities USING (city_id) GROUP BY ALL HAVING amount > 10000
"""


def follow_hourly_entries(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, **options
) -> StreamingQuery:
    """Maintain distinct entry counts per event-time hour and ``entry_event_id`` in ``table``.

    Deduplication state is stored in ``<table>_seen``, partitioned by event day, so duplicates are detected
    however late they arrive. Each micro-batch reads and recomputes only the days it contains.
    """
    keys = ["day", "hour_start", "entry_event_id"]
    timestamped = read_file_stream(spark, inbox, SCHEMAS["entry_events"]).filter(
        "event_time IS NOT NULL"
    )
    time_columns = {
        "day": to_day_key(col("event_time")),
        "hour_start": hour_start(col("event_time")),
    }
    entries = timestamped.withColumns(time_columns).select("log_id", *keys)
    create_table(spark, f"{table}_seen", entries.schema, partition_by=["day"])
    create_table(
        spark,
        table,
        aggregate_by_keys(entries, keys, n_entries="count(1)").schema,
        partition_by=["day"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = DayPartitionedTable(spark, f"{table}_seen")
        with cached(batch_df.distinct()) as deduplicated:
            days = seen_table.days_of(deduplicated)
            new_entries = deduplicated.join(
                seen_table.read(days).select("log_id"), "log_id", "anti"
            )
            append_batch(seen_table, new_entries.hint("rebalance", "day"), batch_id)
        DayPartitionedTable(spark, table).replace(
            days, aggregate_by_keys(seen_table.read(days), keys, n_entries="count(1)")
        )

    return for_each_batch(entries, process_batch, checkpoint, **options)


def stream_hourly_distinct_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entry log as a stream and return deduplicated hourly page entry counts, including late data."""
    return _replay_log(spark, data_dir, "entry_events", follow_hourly_entries).drop(
        "day"
    )


STREAM_HOURLY_DISTINCT_ENTRIES_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, entry_event_id, count(DISTINCT log_id) AS n_entries
FROM entry_events WHERE event_time IS NOT NULL GROUP BY ALL
"""
