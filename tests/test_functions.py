from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesloom.functions import cells, fiscal, money, text
from tests.support import make_df, collect_by_key, parse_timestamp


def apply_to_cases(function, cases: dict) -> dict:
    return collect_by_key(
        make_df(given=list(cases)).withColumn("result", function("given")),
        "given",
        "result",
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.strip,
            {
                "\t a b\xa0\n": "a b",
                "\N{IDEOGRAPHIC SPACE}é\N{EM SPACE}": "é",
                " ": "",
                None: None,
            },
        ),
        (text.strip_to_null, {" a ": "a", "\xa0": None, None: None}),
        (text.strip_to_empty, {" a ": "a", None: ""}),
        (text.ascii_upper, {"süd b": "SüD B"}),
        (
            fiscal.fiscal_year,
            {date(2026, 3, 31): 2025, date(2026, 4, 1): 2026, date(2027, 1, 15): 2026},
        ),
        (fiscal.fiscal_month, {date(2026, 3, 31): 12, date(2026, 4, 1): 1}),
        (fiscal.fiscal_month, {date(2026, 5, 31): 2, date(2027, 1, 15): 10}),
        (fiscal.month_label, {date(2027, 1, 1): "Jan-27"}),
    ],
)
def test_simple_expressions(function, cases):
    assert apply_to_cases(function, cases) == cases


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            text.contains_any_pattern("net amt", "a.b"),
            {"The NET AMT": True, "a.b": True, "axb": False},
        ),
        (
            text.contains_all_pattern("MAY", "VAL"),
            {"Value\nfor may": True, "May units": False},
        ),
        (
            text.stripped_equals_pattern("No. of BEs"),
            {"\xa0No. of BEs ": True, "no. of bes": False, "No. of BEs 2": False},
        ),
        (
            text.stripped_equals_pattern("hq", ignore_case=True),
            {" HQ": True, "HQ Code": False},
        ),
    ],
)
def test_heading_patterns(pattern, cases):
    assert apply_to_cases(lambda column: text.matches(column, pattern), cases) == cases


def test_parse_decimal_accepts_only_plain_decimals_and_rounds_half_up():
    valid_cases = {
        "1,200.50": "1200.50",
        " -2.345 ": "-2.35",
        ".005": "0.01",
        "+3.": "3",
    }
    invalid_inputs = ["1e3", "(75.00)", "NaN", "१२", "1 2", ".", "", None]
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert (
        apply_to_cases(
            lambda column: cells.parse_decimal(
                F.col(column), money.AMOUNT_TYPE, allow_commas=True
            ),
            cases,
        )
        == cases
    )


def test_parse_date_uses_first_ten_characters():
    cases = dict.fromkeys(
        ["2026-04-05 00:00:00", "2026-04-05T23:59", "2026-4-5"], date(2026, 4, 5)
    )
    cases |= dict.fromkeys(
        [
            "2026-4-5 10:00",
            "2026-02-30",
            "26-04-05",
            "0000-01-01",
            "2026-04",
            " 2026-04-05",
            None,
        ]
    )
    assert (
        apply_to_cases(lambda column: cells.parse_date(F.col(column)), cases) == cases
    )


def test_upload_minute_truncates_dst_gap_and_pre_epoch_timestamps():
    cases = {
        parse_timestamp("2026-03-08 02:30:59.999999"): parse_timestamp(
            "2026-03-08 02:30"
        ),
        parse_timestamp("1969-12-31 23:59:30"): parse_timestamp("1969-12-31 23:59"),
        None: None,
    }
    assert apply_to_cases(fiscal.upload_minute, cases) == cases


def test_rounded_percent_avoids_double_rounding():
    cases = {
        "50000000": "0.01",
        "49999999.99": "0.00",
        "-50000000": "-0.01",
        "1234450000000": "123.45",
    }
    denominator = F.lit(10**12).cast(money.TARGET_SUM_TYPE)
    rounded = apply_to_cases(
        lambda column: money.rounded_percent(
            F.col(column).cast("decimal(26,2)"), denominator
        ),
        cases,
    )
    assert {numerator: str(value) for numerator, value in rounded.items()} == cases
