"""Check the date, money and CSV functions against pure Python references. The malformed inputs are synthetic."""

import csv
import math
import random
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from tallyworth.functions.csv_records import parse_invoice_line, get_record_error
from tallyworth.functions.dates import (
    subtract_months,
    parse_date_prefix,
    utc_date,
    utc_hour,
)
from tallyworth.functions.money import line_value, rounded_mean, sum_line_values
from tests.odd_shop import (
    EDGE_CASE_DATES,
    EDGE_CASE_PRICES,
    EDGE_CASE_QUANTITIES,
    csv_line,
)


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def reference_parse_date(text):
    match = text and re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", text[:8].strip(" ")
    )
    try:
        return datetime.strptime(match[0], "%m/%d/%y").date() if match else None
    except ValueError:
        return None


def test_parses_known_date_strings(spark):
    cases = {
        "12/01/10 08:26": date(2010, 12, 1),
        "12/1/10 8:26": date(2010, 12, 1),
        " 1/4/11 ": date(2011, 1, 4),
        "01/01/68": date(2068, 1, 1),
        "01/01/69": date(1969, 1, 1),
        "02/29/00": date(2000, 2, 29),
        "03/05/2011 09:00": date(2020, 3, 5),
        "1/4/11 9:05": None,
        "02/29/11": None,
        "13/01/10": None,
    }
    assert evaluate(spark, parse_date_prefix("text"), text=list(cases)) == list(
        cases.values()
    )


def test_date_parsing_matches_reference_on_malformed_strings(spark):
    texts = list(EDGE_CASE_DATES)
    replacements = ["", "0", "9", " ", "/", "-", "+", "T", ":", "\t", "\n", "\0", "٣"]
    for text in ("12/21/10 08:26", "1/4/11   ", "02/29/96"):
        for (i, j), (char_i, char_j) in product(
            combinations(range(8), 2), product(replacements, repeat=2)
        ):
            texts.append(text[:i] + char_i + text[i + 1 : j] + char_j + text[j + 1 :])
    actual = evaluate(spark, parse_date_prefix("text"), text=texts)
    assert [
        text
        for text, parsed in zip(texts, actual)
        if parsed != reference_parse_date(text)
    ] == []


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(date(2011, 8, 8), 19) == date(2010, 1, 8)
    assert subtract_months(date(2012, 3, 31), 1) == date(2012, 2, 29)


def test_utc_functions_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = timestamp_seconds(
        lit(datetime(2011, 12, 13, 23, 50, tzinfo=UTC).timestamp())
    )
    hour, day = (
        session.range(1)
        .select(unix_seconds(utc_hour(timestamp)), utc_date(timestamp))
        .first()
    )
    assert (hour, day) == (
        datetime(2011, 12, 13, 23, tzinfo=UTC).timestamp(),
        date(2011, 12, 13),
    )


def reference_line_value(price, quantity):
    if price is None or quantity is None or not math.isfinite(price):
        return None
    return Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP) * quantity


def test_line_values_and_sums_are_exact(spark):
    rng = random.Random(2)
    prices = [
        *EDGE_CASE_PRICES,
        0.1,
        0.29,
        1.005,
        5e-7,
        -5e-7,
        99999.99,
        1e10 + 0.01,
        *(rng.random() for _ in range(20)),
    ]
    pairs = list(product(prices, [*EDGE_CASE_QUANTITIES, 1, 3, 2**63 - 1]))
    groups = [rng.randrange(100) for _ in pairs]
    columns = {
        "unitprice": [price for price, _ in pairs],
        "quantity": [quantity for _, quantity in pairs],
    }
    with localcontext(prec=50):
        values = [reference_line_value(*pair) for pair in pairs]
        values_by_group = defaultdict(list)
        for group, value in zip(groups, values):
            values_by_group[group] += [] if value is None else [value]
        expected_sums = {
            group: sum(non_null) if non_null else None
            for group, non_null in values_by_group.items()
        }

    assert evaluate(spark, line_value(), **columns) == [
        None if value is None else float(value) for value in values
    ]
    lines_df = spark.createDataFrame(pa.table({"group": groups, **columns}))
    assert (
        dict(lines_df.groupBy("group").agg(sum_line_values()).collect())
        == expected_sums
    )


def test_mean_rounds_half_away_from_zero(spark):
    columns = {"cents": [201, -201, 57, 100, -200, 0], "orders": [2, 2, 2, 3, 3, 7]}
    means = evaluate(spark, rounded_mean("cents", col("orders")), **columns)
    assert means == [1.01, -1.01, 0.29, 0.33, -0.67, 0.0]


def record(text="a", quantity="1", price="1"):
    return f"1,A,{text},{quantity},01/05/11,{price},7,Norland"


RECORDS = {
    None: [
        ",,,,,,,",
        *(
            record(text=text)
            for text in (
                '""',
                '""""',
                '"a,""b"""',
                " a ",
                "\\",
                '"' + 'ab""' * 50_000 + '"',
            )
        ),
        *(
            record(quantity=text)
            for text in (
                "",
                '""',
                '"-5"',
                "+5",
                str(2**63 - 1),
                str(-(2**63)),
                "0" * 30 + "1",
            )
        ),
        *(record(price=text) for text in ("", '"2.5"', "-.5", "5.", "+1e3", "2.5E-2")),
    ],
    "fields": [
        " ",
        "1,A,a,1",
        record() + ",",
        record() + "\n",
        *(
            record(text=text)
            for text in ('"open', '5" mug', '"a"b', ' "a"', '"a\nb"', "a\rb", '"""')
        ),
    ],
    "quantity": [
        record(quantity=text, price="x")
        for text in (
            "x",
            "1.0",
            " 1",
            "1 ",
            "-",
            "1e3",
            "٣",
            '"1,0"',
            '""""',
            str(2**63),
            f'"{-(2**63) - 1}"',
        )
    ],
    "unitprice": [
        record(price=text)
        for text in ("NaN", "Infinity", '"1,5"', " 1", ".", "1e", "1d", "0x1", "1.2.3")
    ],
}


@pytest.mark.parametrize("fault", RECORDS)
def test_classifies_record_errors(spark, fault):
    assert evaluate(spark, get_record_error(col("line")), line=RECORDS[fault]) == [
        fault
    ] * len(RECORDS[fault])


def test_parsing_valid_records_matches_python_csv_reader(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "a",
        "#",
        "'",
        "\t",
        "é",
        "😀",
        "\0",
        "﻿",
        " ",
        "null",
    ]

    def rand_str():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [
        (
            rand_str(),
            rand_str(),
            rand_str(),
            rng.randint(-9, 9),
            rand_str(),
            rng.random(),
            rand_str(),
            rand_str(),
        )
        for _ in range(2000)
    ]
    lines = [
        csv_line(row, quoting)
        for row in rows
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ] + RECORDS[None]
    csv.field_size_limit(max(map(len, lines)))
    types = (str, str, str, int, str, float, str, str)
    expected = [
        tuple(cast(field) if field else None for cast, field in zip(types, row))
        for row in csv.reader(lines)
    ]

    assert set(evaluate(spark, get_record_error(col("line")), line=lines)) == {None}
    actual = evaluate(spark, parse_invoice_line(col("line")), line=lines)
    assert [
        (tuple(row), ref_row)
        for row, ref_row in zip(actual, expected)
        if tuple(row) != ref_row
    ][:3] == []
