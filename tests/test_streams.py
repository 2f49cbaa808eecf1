"""Test that streaming output stays correct with late data, duplicate input and mid-batch failures."""

import os
from datetime import datetime
from decimal import Decimal
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import streams
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.rewrites import upsert_rows
from tallyhouse.sources.versions import DayPartitionedTable
from tallyhouse.sources.warehouse import SCHEMAS
from tallyhouse.streaming import sinks
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    files_by_day,
    make_df,
    stopping_at,
    write_lines,
)

MON, TUE = "20171106", "20171107"


class StreamHarness:
    """Manages the input directory, checkpoint and output table of a streaming job under test."""

    def __init__(self, spark, database, folder, follow, **options):
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir()
        self._spark = spark
        self._table = f"{database}.current"
        self.start = partial(
            follow, spark, str(self.inbox), self._table, str(self.checkpoint), **options
        )

    def deliver(self, source_table, *rows):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[source_table]), self.inbox / ".arriving"
        )
        (self.inbox / ".arriving").rename(
            self.inbox / f"{len(os.listdir(self.inbox))}.parquet"
        )

    def table(self):
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def caught_up(self):
        self.start().awaitTermination()
        return self.table()


@pytest.fixture
def stream(spark, database, tmp_path):
    return partial(StreamHarness, spark, database, tmp_path)


def check(day, paytype=32):
    return 1, 1, "sendevent", paytype, 1, None, None, day


def order(day, city_id, price):
    return 1, 1, 7, city_id, None, Decimal(price), None, None, None, day


def make_entry_event(log_id, event_time):
    return log_id, 1, 7, None, None, event_time, MON


def test_running_stream_updates_table_after_each_batch(stream):
    harness = stream(
        streams.follow_payment_counts, state_partitions=2, every="100 milliseconds"
    )
    query = harness.start()
    try:
        for rows, expected in [
            ([check(TUE)], [(TUE, 1, 1)]),
            ([check(MON, 31), check(TUE)], [(MON, 1, 0), (TUE, 2, 2)]),
        ]:
            harness.deliver("payment_events", *rows)
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(harness.table(), expected)
    finally:
        query.stop()


def test_refund_removes_high_revenue_merchant_without_rewriting_other_partitions(
    spark, stream
):
    cities_df = make_df(spark, [(1, "One", None)], SCHEMAS["cities"])
    harness = stream(streams.follow_high_revenue, state_partitions=2, cities=cities_df)
    harness.deliver(
        "order_facts", order(MON, 1, "10000.01"), order(TUE, None, "10000.01")
    )
    files_before = files_by_day(harness.caught_up())
    assert len(files_before) == 2

    harness.deliver("order_facts", order(TUE, None, "-0.01"))
    assert_same_rows(harness.caught_up(), [(1, 7, Decimal("10000.01"), "One", MON)])
    assert files_by_day(harness.table()) == {MON: files_before[MON]}


def test_batch_that_fails_after_write_is_not_double_counted(spark, stream):
    harness = stream(
        streams.follow_high_revenue,
        state_partitions=2,
        cities=make_df(spark, [], SCHEMAS["cities"]),
    )
    harness.deliver("order_facts", order(MON, 1, "20000"))
    harness.caught_up()
    harness.deliver("order_facts", order(MON, 1, "1"))
    with stopping_at("UNSET TBLPROPERTIES"):
        harness.caught_up()
    assert_same_rows(harness.caught_up(), [(1, 7, Decimal("20001"), None, MON)])


def test_deduplicates_across_restarts_and_counts_late_events(stream):
    event_time = datetime(2017, 10, 15, 0, 59, 59)
    late_time = datetime(2001, 1, 1, 5, 1)
    harness = stream(streams.follow_hourly_entries)
    harness.deliver(
        "entry_events",
        make_entry_event(1, event_time),
        make_entry_event(1, event_time),
        make_entry_event(2, None),
    )
    harness.caught_up()
    harness.deliver(
        "entry_events",
        make_entry_event(1, event_time),
        make_entry_event(3, event_time),
        make_entry_event(4, late_time),
    )
    expected = [
        (datetime(2017, 10, 15), None, 2, "20171015"),
        (datetime(2001, 1, 1, 5), None, 1, "20010101"),
    ]
    assert_same_rows(harness.caught_up(), expected)


def test_duplicate_burst_counts_once_after_crash_and_rewrites_only_its_partition(
    stream,
):
    monday = datetime(2017, 11, 6, 9)
    tuesday = datetime(2017, 11, 7, 9)
    harness = stream(streams.follow_hourly_entries)
    harness.deliver("entry_events", make_entry_event(1, monday))
    files_before = set(harness.caught_up().inputFiles())
    harness.deliver("entry_events", *[make_entry_event(2, tuesday)] * 50_000)
    with stopping_at(" SET TBLPROPERTIES"):
        harness.caught_up()
    assert_same_rows(
        harness.caught_up().drop("day"), [(monday, None, 1), (tuesday, None, 1)]
    )
    assert files_before < set(harness.table().inputFiles())


def test_output_table_supports_upsert_and_compaction_between_runs(
    spark, database, stream
):
    harness = stream(streams.follow_order_files)
    for i, day in enumerate([MON, TUE, TUE]):
        write_lines(harness.inbox / f"dt={day}" / f"{i}.txt", f"{i}\t7\t1\t5\tstreamed")
        harness.caught_up()
    table = DayPartitionedTable(spark, f"{database}.current")
    assert table.days() == {MON, TUE}

    upsert_rows(
        table,
        make_df(
            spark, [(0, 7, 1, None, "corrected", MON)], table.read().schema.toDDL()
        ),
        ["id"],
    )
    compact(table)
    expected = [(0, "corrected", MON), (1, "streamed", TUE), (2, "streamed", TUE)]
    assert_same_rows(harness.table().select("id", "remark", "dt"), expected)
    assert len(harness.table().inputFiles()) == 2

    write_lines(harness.inbox / f"dt={MON}" / "3.txt", "3")
    assert_same_rows(
        harness.caught_up().select("id", "remark", "dt"), [*expected, (3, None, MON)]
    )


def test_batch_interrupted_between_file_moves_completes_after_table_rewrite(
    spark, database, stream
):
    harness = stream(streams.follow_order_files)
    original_move = sinks.move_into
    write_lines(harness.inbox / f"dt={MON}" / "a.txt", "1")
    write_lines(harness.inbox / f"dt={TUE}" / "a.txt", "2")

    def move_and_crash(*args):
        original_move(*args)
        raise SimulatedCrash("after one file")

    with mock.patch.object(sinks, "move_into", move_and_crash), pytest.raises(
        Exception, match="after one file"
    ):
        harness.caught_up()
    table = DayPartitionedTable(spark, f"{database}.current")
    table.replace(table.days(), table.read())
    assert_same_rows(harness.caught_up().select("id", "dt"), [(1, MON), (2, TUE)])


def test_each_file_is_ingested_exactly_once_regardless_of_age(stream):
    harness = stream(streams.follow_order_files)
    assert_same_rows(harness.caught_up(), [])
    write_lines(harness.inbox / f"dt={TUE}" / "a.txt", "1\t7\t1\t5\tfirst", "")
    harness.caught_up()
    os.utime(write_lines(harness.inbox / f"dt={MON}" / "b.txt", "2"), (10**9, 10**9))
    harness.caught_up()
    expected = [(1, "first", TUE), (None, None, TUE), (2, None, MON)]
    assert_same_rows(harness.caught_up().select("id", "remark", "dt"), expected)


def test_ingests_order_files_that_arrive_after_stream_starts(stream):
    harness = stream(streams.follow_order_files, every="100 milliseconds")
    query = harness.start()
    try:
        query.processAllAvailable()
        write_lines(harness.inbox.parent / f"dt={MON}" / "a.txt", "1").parent.rename(
            harness.inbox / f"dt={MON}"
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(harness.table().select("id", "dt"), [(1, MON)])
