"""A small synthetic test warehouse covering the edge cases that the table schemas allow.

A third of each log table consists of duplicates of one row, keys are null or orphaned, and text, numbers,
timestamps and JSON are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import EDGE_CASE_TEXTS

DAYS = [
    "20171015",
    "20171031",
    "20171101",
    "20171101",
    "20171102",
    "20171107",
    "20171108",
]
USERS = [None, -1, *range(1, 40)]
MERCHANTS = [None, -7, *range(1, 40)]
CITIES = [None, 1, 1, 2, 3, 99]
CHANNELS = [None, "", " ", "app", "APP", "app ", "\\N", "\U0001f35c", "\uff21"]
CONTROLS = [None, "", "b_IWSaX", "b_IWSaX", "b_MdbaO", "b_MdbaO", "b_iwsax", "b_MdbaO "]
PRICES = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "-9000", "19.99", "5000", "10000", "10000.01", "99999999999.99"],
    ),
]
TIMES = [
    None,
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 10, 15, 12, 30),
    datetime(2017, 10, 31, 23, 59, 59, 999999),
    datetime(2017, 11, 1),
    datetime(2017, 11, 1, 12, 0, 0, 1),
    datetime(2016, 3, 31, 8),
    datetime(1969, 12, 31, 23, 59, 59),
]
NOVEMBER_FIRST_EPOCH = 1509494400
EPOCHS = [
    *(
        None,
        -1,
        0,
        1508027400,
        NOVEMBER_FIRST_EPOCH * 1000,
        10**11 - 1,
        10**11,
        2**63 - 1,
    ),
    *(NOVEMBER_FIRST_EPOCH + seconds for seconds in (-1, 0, 86399, 86400)),
]
AMOUNTS = [
    *(
        None,
        "",
        " ",
        "12",
        " 12 ",
        "+12",
        "-12",
        "1.9",
        "-1.9",
        "1.005",
        "-1.005",
        "0.999",
        "007",
    ),
    *("1,5", "1e3", ".5", "5.", "¥5", "12\n", "\t12", "１２"),
    *("9999999999999999.99", "9999999999999999.995", str(2**63 - 1), str(2**63)),
]
STATUS_NAMES = [
    False,
    False,
    True,
    "false",
    "False",
    "false ",
    0,
    None,
    [False],
    {"a": "é"},
    "",
    '"q"',
    "{x}",
    "1.50",
]
AD_MARKERS = [
    None,
    None,
    None,
    "",
    "",
    " ",
    "null",
    False,
    0,
    {},
    [1],
    {"plan": 1},
    "{plan}",
    "[1]",
    "plan.4",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)

    def random_rows(count: int, *columns: Sequence) -> list[tuple]:
        return [tuple(rng.choice(values) for values in columns) for _ in range(count)]

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, 1)]

    def add_duplicates(rows: list[tuple], repeated_row: tuple) -> list[tuple]:
        combined = [*rows, *rows[:20], *[repeated_row] * (len(rows) // 2)]
        rng.shuffle(combined)
        return combined

    def maybe_corrupt(text: str) -> str | None:
        return rng.choice(
            [text] * 12
            + [None, "", text[:-1], text + " x", f"[{text}]", text.replace('"', "'")]
        )

    def make_detail_json(poi_id: int | None) -> str | None:
        raw_poi_id = rng.choice(
            [
                poi_id,
                poi_id,
                poi_id,
                str(poi_id),
                f"00{poi_id}",
                f" {poi_id}",
                [poi_id],
                "",
                5,
            ]
        )
        attribute = {
            "slot": 1,
            "poi_id": raw_poi_id,
            rng.choice(["ad", "ad", "AD"]): rng.choice(AD_MARKERS),
        }
        raw_attribute = rng.choice(
            [attribute] * 4 + [maybe_corrupt(json.dumps(attribute))] * 3 + [[attribute]]
        )
        return maybe_corrupt(json.dumps({"attribute": raw_attribute, "page": "home"}))

    def make_status_json() -> str | None:
        person = {
            rng.choice(["name", "name", "name", "Name"]): rng.choice(STATUS_NAMES),
            "level": 3,
        }
        inner = {
            "step": 2,
            "person": rng.choice([person] * 6 + [None, json.dumps(person), [person]]),
        }
        outer = {
            "status": rng.choice([inner] * 6 + [None, "pending", json.dumps(inner)])
        }
        return maybe_corrupt(json.dumps(outer, indent=rng.choice([None, 2])))

    def make_order_line() -> str:
        ids = [
            "\\N",
            "",
            "-0",
            "007",
            "+1",
            " 1",
            "1.0",
            "9" * 18,
            "9" * 19,
            *map(str, range(1, 60)),
        ]
        prices = [
            "\\N",
            "",
            "1.",
            "1.5",
            "-1.55",
            "1.555",
            "9" * 17,
            "1,5",
            "20000",
            "7",
            "12.50",
            "6000.00",
        ]
        remarks = [
            text
            for text in EDGE_CASE_TEXTS
            if text is not None and not set(text) & set("\r\n")
        ]
        fields = [
            rng.choice(values)
            for values in (ids, ids, ids[:14], prices, remarks, ["extra"])
        ]
        return "\t".join(fields[: rng.choice([5] * 12 + [0, 2, 4, 6])])

    def make_document_text() -> str | None:
        texts = [text for text in EDGE_CASE_TEXTS[:-1] if text is not None]
        return rng.choice(
            [
                None,
                "",
                " \t",
                *[" ".join(rng.choices(texts, k=12))] * 5,
                EDGE_CASE_TEXTS[-1],
            ]
        )

    entries = add_row_ids(
        [
            (user, poi, control, make_detail_json(poi), time, day)
            for user, poi, control, time, day in random_rows(
                600, USERS, MERCHANTS, CONTROLS, TIMES, DAYS
            )
        ]
    )
    dates = [None, *(date(2017, 10, 28) + timedelta(offset) for offset in range(14))]
    minutes = [None, -1, 0, 20, 21, 25, 30, 31, 2**31 - 1]
    methods = [None, "", "sendevent", "sendevent", "SendEvent", "sendevent "]
    order_ids = [None, *range(80)]
    orders = random_rows(
        400,
        order_ids,
        USERS,
        MERCHANTS,
        CITIES,
        TIMES,
        PRICES,
        minutes,
        CHANNELS,
        EDGE_CASE_TEXTS,
        DAYS,
    )
    batch_days = random_rows(400, [1, 2, 10], [*DAYS[2:], "20171201"])
    daily_orders = random_rows(400, USERS, dates, [None, -1, 0, 1, 1, 2], DAYS)
    payments = random_rows(
        400,
        USERS,
        methods,
        [None, 31, 32],
        [None, -1, 1, 1],
        AMOUNTS,
        EPOCHS,
        ["20180714", "20180715"],
    )
    cells = [None, "", " ", "a", "a", "a", "A", "b", "c"]
    snapshots = random_rows(300, MERCHANTS[1:], EPOCHS, [None, True, False], DAYS)
    salaries = [None, -(2**31), 2**31 - 1, *[100] * 10, *range(90, 112)]
    return {
        "entry_events": add_duplicates(
            entries,
            (0, 1, 1, "b_IWSaX", '{"attribute":{"poi_id":1}}', TIMES[1], "20171101"),
        ),
        "order_facts": add_duplicates(
            orders,
            (1, 1, 1, 1, TIMES[3], Decimal("60.00"), 20, "app", None, "20171101"),
        ),
        "order_file_lines": add_row_ids(
            [(batch, make_order_line(), day) for batch, day in batch_days]
        ),
        "user_daily_orders": add_duplicates(daily_orders, (1, dates[6], 1, "20171102")),
        "payment_events": add_duplicates(
            add_row_ids(payments), (0, 1, "sendevent", 32, 1, "1.50", 0, "20180715")
        ),
        "merchants": add_row_ids(
            random_rows(120, EDGE_CASE_TEXTS, CITIES, cells, CHANNELS)
        )[3:],
        "merchant_days": add_duplicates(
            snapshots, (4, NOVEMBER_FIRST_EPOCH, True, "20171101")
        ),
        "cities": [(1, "One", "North"), (2, "", None), (3, "Three", "north")],
        "access_logs": add_duplicates(
            random_rows(300, USERS, EDGE_CASE_TEXTS, DAYS), (None, None, "20171102")
        ),
        "salaries": add_row_ids(
            random_rows(300, [None, "", "a", "a", "a", "A"], salaries)
        ),
        "json_docs": add_row_ids([(make_status_json(),) for _ in range(300)]),
        "review_docs": add_row_ids([(make_document_text(),) for _ in range(60)]),
        "documents": add_row_ids(
            [(make_document_text(), "en", "test", 0) for _ in range(60)]
        ),
    }
