"""Test column expressions on edge cases. Email addresses and malformed strings are synthetic."""

import calendar
import hashlib
from datetime import date, timedelta

import pytest

from martwright.functions.dates import (
    compact_date,
    from_epoch_seconds,
    iso_date,
    quarter_since,
    offset_timestamp,
    utc_date,
    whole_hours,
)
from martwright.functions.json_text import is_whole_json
from martwright.functions.personality import product_type, type_attributes
from martwright.functions.privacy import validate_scale_factor, pseudonym, scale_amount
from martwright.functions.text import (
    clean_email,
    last_path_segment,
    plain_number,
    extract_url_number,
)
from tests.comparing import assert_rows_equal
from tests.feeds import parse_timestamp, create_df


def assert_column_function(spark, column_func, cases, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("value", column_func("value")), cases.items())


def test_clean_email_handles_unicode_whitespace_and_case(spark):
    cases = {
        "\xa0\tAnn@Example.COM\N{IDEOGRAPHIC SPACE}\x85\n": "ann@example.com",
        "a b@example.com": "a b@example.com",
        "ÑÖ.ΟΔΟΣ@example.com": "ñö.οδος@example.com",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        " \t": "",
        None: None,
    }
    assert_column_function(spark, clean_email, cases)


def test_plain_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["1,50", "1e3", "+1", " 1", "1\n", ".5", "5.", "NaN", "1d", "٣", "", None]
    )
    assert_column_function(
        spark, plain_number, {"12": 12.0, "-0.50": -0.5, "007": 7.0, **invalid_cases}
    )


def test_extract_url_number_uses_first_numeric_match(spark):
    cases = {
        "?s=12.5&s=3": 12.5,
        "?s=&s=3": 3.0,
        "?s=.5": 0.5,
        "?s=5.x": 5.0,
        "?s=1.2.3&s=4": None,
        "?S=1": None,
    }
    assert_column_function(spark, lambda url: extract_url_number(url, "s"), cases)


def test_last_path_segment(spark):
    cases = {
        "https://x/a/b//?c=/d": "b",
        "/a#/b?c": "a",
        "https://x": "x",
        "a/": None,
        "/": None,
        "?/a": None,
    }
    assert_column_function(spark, last_path_segment, cases)


def test_date_parsers_reject_invalid_dates_and_formats(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-2-9",
            "2024-02-09T10",
            " 2024-02-09",
            "0000-01-01",
            "",
        ]
    )
    assert_column_function(
        spark, iso_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases}
    )
    invalid_cases = dict.fromkeys(
        ["20230229", "2024029", "202402290", "2024-02-29", "20240229\n", None]
    )
    assert_column_function(
        spark, compact_date, {"20240229": date(2024, 2, 29), **invalid_cases}
    )


def test_offset_timestamp_requires_utc_offset(spark):
    cases = {
        "2024-03-01T00:30:00+01:00": parse_timestamp("2024-02-29 23:30"),
        "2024-03-01T00:30:00Z": parse_timestamp("2024-03-01 00:30"),
        **dict.fromkeys(
            [
                "2024-03-01T00:30:00",
                "2024-03-01T24:00:00Z",
                "2024-03-01T00:30:00+0100",
                "",
            ]
        ),
    }
    assert_column_function(spark, offset_timestamp, cases)


def test_out_of_range_epoch_seconds_return_null(spark):
    assert_column_function(
        spark,
        from_epoch_seconds,
        {-1: parse_timestamp("1969-12-31 23:59:59"), 2**62: None},
        "bigint",
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    cases = {
        parse_timestamp("2024-03-01 00:00"): date(2024, 3, 1),
        parse_timestamp("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
    }
    assert_column_function(spark, utc_date, cases, "timestamp")


def test_whole_hours_truncates_toward_zero(spark):
    start = parse_timestamp("2024-01-02")
    delta = timedelta(hours=25, microseconds=-1)
    intervals = create_df(
        spark,
        "a timestamp, b timestamp",
        [(start, start + delta), (start, start - delta), (start, None)],
    )
    assert_rows_equal(intervals.select(whole_hours("a", "b")), [(24,), (-24,), (None,)])


def test_quarter_since_matches_iterative_reference(spark):
    def add_months(start, months):
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    start_dates = [
        date(2020, 1, 31),
        date(2020, 2, 29),
        date(2021, 8, 31),
        date(2021, 11, 30),
        date(2022, 3, 1),
    ]
    date_pairs = [
        (start, start + timedelta(days=offset))
        for start in start_dates
        for offset in range(-80, 1900)
    ]
    expected = [
        (
            start,
            day,
            next(
                quarter for quarter in range(25) if day < add_months(start, 3 * quarter)
            ),
        )
        for start, day in date_pairs
    ]
    assert_rows_equal(
        create_df(spark, "start date, day date", date_pairs).select(
            "*", quarter_since("start", "day")
        ),
        expected,
    )


def test_is_whole_json_rejects_malformed_and_nonstandard_json(spark):
    valid = ['{"a": [1, null]}', ' {"a": 1, "a": 2}\n', "[]", "null", '"]"', "5"]
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1}{}',
        '{"a": [1',
        '{"a": "',
        "",
        " ",
        None,
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,]}',
        '{"a": 01}',
        "{a: 1}",
        '{"a": "\n"}',
        '{"a": 1} // x',
    ]
    assert_column_function(
        spark,
        is_whole_json,
        dict.fromkeys(valid, True) | dict.fromkeys(malformed + nonstandard, False),
    )


def test_product_type_extracts_first_four_letter_uppercase_token(spark):
    cases = {
        "Report - INFJ": "INFJ",
        "FULL Report INFJ": "FULL",
        "résuméENTP": "ENTP",
        "INFJ_v2 ESTPS": None,
    }
    assert_column_function(spark, product_type, cases)


def test_type_attributes(spark):
    types = create_df(spark, "letters string", [("ESTP",), ("estp",), (None,)])
    estp_attributes = (
        "Se",
        "Ti",
        "Tactician",
        "Sage",
        "Tactician-Sage",
        "SP",
        "Ti",
        "Se",
        "Sage",
        "Tactician",
    )
    assert_rows_equal(
        types.select(type_attributes("letters").alias("of")).select("of.*"),
        [estp_attributes, *[(None,) * 10] * 2],
    )


def test_pseudonym_is_salted_hash_of_email(spark):
    def expected_pseudonym(email):
        return f"user_{hashlib.md5(f'pepper{email}'.encode()).hexdigest()[:10]}@example.com"

    cases = {
        "zoë@example.com": expected_pseudonym("zoë@example.com"),
        "": expected_pseudonym(""),
        None: None,
    }
    assert_column_function(spark, lambda email: pseudonym(email, "pepper"), cases)


def test_scale_amount_rounds_half_to_even(spark):
    cases = {
        0.5: 0.68,
        1.5: 2.06,
        -0.5: -0.68,
        0.1 + 0.2 + 0.2: 0.68,
        10.0: 13.7,
        None: None,
    }
    assert_column_function(
        spark, lambda amount: scale_amount(amount, 1.37), cases, "double"
    )


@pytest.mark.parametrize(
    "factor", [None, "", "much", 0, -1.5, float("nan"), float("inf")]
)
def test_scale_factor_must_be_a_positive_number(factor):
    with pytest.raises(ValueError, match="scale factor"):
        validate_scale_factor(factor)
