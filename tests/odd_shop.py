"""Small synthetic retail dataset with customers at every business rule boundary and deliberately corrupt rows."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta

from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tests.support import make_history, make_line

BOUNDARY_CUSTOMERS = {
    "two invoices in a day": "12/01/10 10@2.5; 03/15/11 2@5; 03/15/11 2@5; 10/20/11 1@100",
    "one day before the cutoff": "01/10/11 10@1; 11/01/11 10@1",
    "long gone": "01/10/11 10@1; 02/10/11 10@1",
    "idle for 90 days": "01/05/11 5@3; 02/05/11 5@4; 09/13/11 1@1",
    "idle for 91 days": "01/05/11 5@3; 02/05/11 5@4; 09/12/11 1@1",
    "return day": "01/05/11 10@10; 02/05/11 -2@10; 03/05/11 5@10; 11/11/11 1@5",
    "mixed day": "01/05/11 10@10; 02/05/11 5@10; 03/05/11 10@1; 03/05/11 -1@20; 12/01/11 1@1",
    "third day on the cutoff": "06/01/11 5@10; 07/01/11 5@10; 08/08/11 5@20; 11/30/11 2@10",
    "second day on the cutoff": "07/01/11 5@10; 08/08/11 5@20; 11/30/11 2@10",
    "day below one": "01/05/11 1@10; 02/05/11 1@0.5; 03/05/11 1@8; 11/01/11 1@1",
    "on the limit": "01/05/11 100@100; 02/05/11 100@50; 11/01/11 1@1",
    "above the limit": "01/05/11 100@100; 02/05/11 1@5000.01; 11/01/11 1@1",
    "capped target": "01/05/11 10@10; 02/05/11 10@10; 11/01/11 1000@200",
    "capped repeat value": "01/05/11 -1000@200; 02/05/11 1000@105; 03/05/11 1000@105; 11/01/11 1@1",
    "negative repeat value": "01/05/11 100@1; 02/05/11 1@1; 03/05/11 -5@1; 11/01/11 1@1",
    "after the as-of day": "01/05/11 1@10; 02/05/11 1@10; 12/20/11 1@10",
    "repeat by dropped days": "01/05/11 1@100; 01/05/11 -5@1; 02/05/11 1@100; 02/05/11 -5@1; 09/20/11 1@10",
    "undated line": "01/05/11 1@10; 02/05/11 1@10; NULL 1@7; 11/01/11 1@1",
    "active by a dropped day": "01/05/11 1@10; 02/05/11 1@10; 11/01/11 10@1; 11/01/11 -1@20",
    "two spellings": "1/4/11 1@10; 01/04/11 1@10; 11/01/11 1@1",
    "no price": "01/05/11 1@10; 02/05/11 1@NULL; 03/05/11 1@10; 11/01/11 1@1",
    "rounds to nothing": "01/05/11 1@10; 02/05/11 1@0.004; 11/01/11 1@1",
    "half a cent on average": "01/05/11 1@1; 02/05/11 1@1.01; 11/01/11 1@1",
    "first day dropped": "01/05/11 1@100; 01/05/11 -5@1; 02/05/11 1@100; 03/05/11 1@50; 11/01/11 1@1",
    "unpadded dates": "1/5/11  1@10; 12/1/10  1@10; 11/01/11 1@1",
    "nets to exactly zero": "01/05/11 1@10; 02/05/11 1@0.1; 02/05/11 1@0.2; 02/05/11 -1@0.3; 11/01/11 1@1",
    None: "01/05/11 1@10; 02/05/11 1@10; 11/01/11 1@10",
}

EDGE_CASE_IDS = [
    "",
    " ",
    "7",
    "7 ",
    " 7",
    "7.0",
    "a",
    "A",
    'x,"y"',
    "#1",
    "back\\slash\\",
    "Ａ",
    "😀",
    "null",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "1/4/11 9:05",
    "12/1/10 8:26",
    "03/05/2011 09:00",
    "2011-03-05",
    "01/01/70 00:00",
]
EDGE_CASE_PRICES = [
    None,
    0.0,
    -0.0,
    -3.5,
    0.004,
    0.005,
    1.0000005,
    1e-7,
    250000.0,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_QUANTITIES = [None, 0, -1, -12, 5_012_345_678]
COUNTRIES = [
    "Norland",
    "Norland",
    "Norland",
    " norland ",
    "Östervik",
    "Weißland",
    "",
    None,
]


def boundary_lines():
    return [
        row
        for customer, history in BOUNDARY_CUSTOMERS.items()
        for row in make_history(customer, history)
    ]


def _random_date(rng):
    return date(2009, 6, 1) + timedelta(days=rng.randrange(940))


def _random_lines(rng, count):
    def maybe_inject_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    customers = [*EDGE_CASE_IDS, None, *map(str, range(100, 160))]
    lines = []
    while len(lines) < count:
        customer = "marketplace" if rng.random() < 0.33 else rng.choice(customers)
        invoicedate = maybe_inject_edge_case(
            f"{_random_date(rng):%m/%d/%y} 10:30", EDGE_CASE_DATES
        )
        for _ in range(rng.randint(1, 3)):
            row = make_line(
                customer,
                invoicedate,
                maybe_inject_edge_case(rng.randint(-2, 12), EDGE_CASE_QUANTITIES),
                maybe_inject_edge_case(rng.randint(1, 2000) / 100, EDGE_CASE_PRICES),
                invoice=rng.choice(["1", "2", "C1", None]),
                product=rng.choice(["MUG", "mug", "JUG", None]),
                country=rng.choice(COUNTRIES),
            )
            lines += [row] * maybe_inject_edge_case(1, [2, 3])
    return lines


def csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def _make_dump_records(lines):
    valid_rows = [row for row in lines if row[5] is None or math.isfinite(row[5])]
    files = {
        "plain.csv": [*map(csv_line, valid_rows[::2]), ""],
        "quoted.csv": [csv_line(row, csv.QUOTE_ALL) for row in valid_rows[1::2]],
        "blank.csv": ["", ""],
        "header.csv": [
            "no,code,text,quantity,date,price,customer,country",
            csv_line(valid_rows[0]),
        ],
        "broken.csv": [
            csv_line(valid_rows[1]),
            " ",
            '1,A,"open,1,,1,7,X',
            "1,A,a,1.5,,1,7,X",
            '1,A,a,1,,"1,5",7,X',
        ]
        * 2,
    }
    records = [(name, text) for name, texts in files.items() for text in texts]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _random_feed_messages(rng):
    late_lines = [
        *make_history("one day before the cutoff", "03/01/11 2@4"),
        *make_history("on the limit", "03/01/11 1@0.01"),
        *make_history("return day", "03/05/11 -5@10"),
        *make_history("rounds to nothing", "02/05/11 1@0.004"),
        *make_history("undated line", "NULL 1@1; NULL 1@1"),
        *make_history("mixed day", "12/01/11 1@3; 12/01/11 -1@3"),
        *make_history("newcomer", "01/05/11 1@10; 02/05/11 1@10; 12/14/11 1@1"),
    ]
    start = datetime(2011, 12, 13, 22, tzinfo=UTC)
    lines = late_lines + _random_lines(rng, 120)
    messages = [
        (message_id, start + timedelta(minutes=rng.randrange(300)), *row)
        for message_id, row in enumerate(lines)
    ]
    return messages + rng.choices(messages, k=40) + messages[:1] * 80


def _random_order_days(rng):
    rows = [("only undated", None, 5.0, 1), ("only later", date(2011, 8, 9), 5.0, 1)]
    for customer in [
        *EDGE_CASE_IDS,
        "line\nbreak",
        "marketplace",
        *map(str, range(100, 180)),
    ]:
        days = {
            _random_date(rng)
            for _ in range(1500 if customer == "marketplace" else rng.randint(1, 12))
        }
        days.add(rng.choice([None, date(2011, 8, 8), date(2011, 12, 12), *days]))
        for day in sorted(days, key=str):
            cents = rng.randint(1, 1500 if customer == "marketplace" else 60_000)
            if customer != "marketplace" and rng.random() < 0.06:
                cents = rng.choice([-9000, -1, 99, 100, 20_000_000])
            rows.append(
                (
                    customer,
                    day,
                    cents / 100,
                    int(math.copysign(rng.randint(1, 90), cents)),
                )
            )
    return rows


def _random_requests(rng):
    rows = []
    for request_id in range(150):
        order_count = rng.randint(2, 9)
        spend = rng.randint(1, 900_000) / 100
        recency = rng.randint(9, 400)
        avg_order_value = spend / order_count
        features = [
            spend,
            avg_order_value,
            order_count,
            order_count - 1,
            recency,
            400,
            recency / order_count,
            avg_order_value,
            9.0,
            0,
            0,
            1,
            avg_order_value,
        ]
        if rng.random() < 0.6:
            position = rng.randrange(len(features))
            is_count = isinstance(features[position], int)
            features[position] = rng.choice(
                [None, -1, 1000] if is_count else [None, math.nan, math.inf, -1.0, 1e6]
            )
        rows.append(
            (
                request_id,
                rng.choice([*EDGE_CASE_IDS, None, "line\nbreak", *map(str, range(40))]),
                *features,
            )
        )
    return rows


def edge_case_tables():
    """Return a deterministic (source, rows) pair for each input table."""
    rng = random.Random(1)
    lines = boundary_lines() + _random_lines(rng, 1800)
    return [
        (INVOICE_LINES, lines),
        (INVOICE_DUMP, _make_dump_records(lines)),
        (INVOICE_FEED, _random_feed_messages(rng)),
        (ORDER_DAYS, _random_order_days(rng)),
        (SCORING_REQUESTS, _random_requests(rng)),
    ]


def edge_case_rows(source):
    return next(rows for candidate, rows in edge_case_tables() if candidate is source)
