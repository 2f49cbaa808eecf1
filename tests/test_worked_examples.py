"""Job tests on small synthetic inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs.entries import organic_entries
from tallyhouse.jobs.loading import attach_text_table, load_files_append
from tallyhouse.jobs.merchants import merchant_day_changes
from tallyhouse.jobs.orders import price_band_averages
from tallyhouse.jobs.revenue import high_revenue_merchants, top_quintile_revenue
from tallyhouse.jobs.users import reduce_user_order_streaks, weekly_running_orders
from tallyhouse.jobs.words import map_reviews_to_words
from tests.helpers import assert_same_rows, write_warehouse


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_warehouse(tmp_path, rows_by_table)


def order(poi_id, price, minutes=None):
    return (
        1,
        1,
        poi_id,
        9,
        None,
        price and Decimal(price),
        minutes,
        None,
        None,
        "20171101",
    )


def test_high_revenue_threshold_is_exclusive(spark, tables):
    orders = [
        order(1, "9999.99"),
        order(1, "0.01"),
        order(2, "10000.02"),
        order(2, "-0.01"),
        order(3, None),
    ]
    result = high_revenue_merchants(spark, tables(order_facts=orders))
    assert_same_rows(result, [("20171101", 9, 2, Decimal("10000.01"))])


def test_top_quintile_rounds_up_and_breaks_ties_by_lowest_id(spark, tables):
    orders = [
        order(6, "1"),
        order(6, "2"),
        order(1, "40"),
        *(order(poi_id, "500") for poi_id in (2, 3, 4, 5)),
    ]
    assert_same_rows(
        top_quintile_revenue(spark, tables(order_facts=orders)), [(Decimal("43.00"), 2)]
    )


def test_weekly_orders_use_exclusive_load_date_and_inclusive_order_date_bounds(
    spark, tables
):
    daily_counts = [
        (1, 1, "20171101"),
        (1, 2, "20171102"),
        (8, 4, "20171107"),
        (8, 8, "20171108"),
        (9, 16, "20171105"),
    ]
    rows = [
        (7, date(2017, 11, day), count, load_date)
        for day, count, load_date in daily_counts
    ]
    result = weekly_running_orders(spark, tables(user_daily_orders=rows))
    assert_same_rows(result, [(7, date(2017, 11, 1), 2), (7, date(2017, 11, 8), 6)])


@pytest.mark.parametrize("job", [load_files_append, attach_text_table])
def test_parsing_limits_ids_to_eighteen_digits_and_prices_to_two_decimals(
    spark, tables, job
):
    expected = {
        "999999999999999999\t1\t1\t1.5": (999999999999999999, Decimal("1.50")),
        "1000000000000000000\t1\t1\t1.505": (None, None),
        "-007\t1\t1\t-9999999999999999.99": (-7, Decimal("-9999999999999999.99")),
        "+7\t1\t1\t.5": (None, None),
        " 7\t1\t1\t5.": (None, None),
        "٧\t1\t1\t1e2": (None, None),
    }
    lines = [(i, 1, line, "20171101") for i, line in enumerate(expected)]
    assert_same_rows(
        job(spark, tables(order_file_lines=lines)).select("id", "original_price"),
        expected.values(),
    )


def test_entry_is_organic_only_if_ad_field_is_missing_null_or_empty(spark, tables):
    ad_fields = ["", ',"ad":null', ',"ad":""', ',"AD":"x"']
    ad_fields += [',"ad":" "', ',"ad":"null"', ',"ad":false', ',"ad":0', ',"ad":{}']
    payloads = ['{"attribute":{"poi_id":%d%s}}' % pair for pair in enumerate(ad_fields)]
    entries = [
        (poi_id, 1, poi_id, "b_IWSaX", payload, None, "20171107")
        for poi_id, payload in enumerate(payloads)
    ]
    assert_same_rows(
        organic_entries(spark, tables(entry_events=entries)),
        [("20171107", n, 1) for n in (0, 1, 2, 3)],
    )


def test_price_band_includes_differences_up_to_exactly_five(spark, tables):
    orders = [
        order(1, "-2.00", 10),
        order(1, "3.00", 20),
        order(1, "8.01"),
        order(1, None, 7),
    ]
    assert_same_rows(
        price_band_averages(spark, tables(order_facts=orders)).select(
            "n_rows", "mean_price", "mean_minutes"
        ),
        [(2, 0.5, 15.0), (2, 0.5, 15.0), (1, 8.01, None), (1, None, 7.0)],
    )


def test_snapshots_are_compared_across_year_boundary_but_not_date_gaps(spark, tables):
    hot_key_rows = [(1, None, None, "20171231")] * 300 + [
        (1, None, False, "20171231"),
        (1, None, True, "20180101"),
    ]
    unchanged_rows = [
        (poi_id, None, True, day)
        for poi_id in range(10, 310)
        for day in ("20171231", "20180101")
    ]
    single_day_rows = [
        (2, None, True, "20171231"),
        (3, None, None, "20180101"),
        (4, None, True, "20180103"),
    ]
    assert_same_rows(
        merchant_day_changes(
            spark, tables(merchant_days=hot_key_rows + unchanged_rows + single_day_rows)
        ),
        [
            ("20180101", 1, "closed", "open"),
            ("20180101", 2, "open", "absent"),
            ("20180101", 3, "absent", "unknown"),
        ],
    )


def test_reducer_receives_eligible_rows_in_order_including_duplicates(spark, tables):
    first_day = date(2017, 11, 1)
    second_day = date(2017, 11, 2)
    daily_orders = [
        (7, second_day, 0),
        (7, first_day, 3),
        (7, first_day, 3),
        (7, None, 1),
        (7, first_day, None),
        (None, first_day, 1),
    ]
    data_dir = tables(user_daily_orders=[(*row, "20171101") for row in daily_orders])

    def collect_order_counts(user_id, rows):
        yield user_id, [row.ord_num for row in rows]

    result = reduce_user_order_streaks(
        spark, data_dir, collect_order_counts, "user_id BIGINT, counts ARRAY<BIGINT>"
    )
    assert_same_rows(result, [(7, [3, 3, 0])])


def test_custom_mapper_defines_output_rows_and_schema(spark, tables):
    data_dir = tables(review_docs=[(1, "ab"), (2, "")])
    assert_same_rows(
        map_reviews_to_words(spark, data_dir, lambda row: zip(row.doctext), "c STRING"),
        [("a",), ("b",)],
    )
