"""Tests for column expressions against results computed by hand or in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from paystar.functions import contacts, currency, dates, keys, labels, money, parsing
from paystar.operators.calendar import Calendar
from paystar.settings import Settings
from tests.support import make_df, rows


def assert_maps(spark, column_fn, expected, sql_type="string"):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, {"value": sql_type}, [(value,) for value in expected])
    assert dict(rows(input_df.select("value", column_fn(col("value"))))) == expected


def test_iso_date_accepts_only_valid_dates_and_ignores_time(spark):
    leap_day = date(2020, 2, 29)
    rejected = ["2021-02-29", "2020-2-29", "2020-02", " 2020-02-29", "2020-02-29 10:00"]
    rejected += ["2020-02-29\n", "0000-01-01", "+2020-02-29", "", None]
    accepted = ["2020-02-29", "2020-02-29T23:59:59-11:00", "2020-02-29Twhatever"]
    assert_maps(
        spark,
        parsing.iso_date,
        dict.fromkeys(rejected) | dict.fromkeys(accepted, leap_day),
    )


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_invalid_formats(spark):
    accepted = {
        "5": "5",
        "5.": "5",
        ".5": ".5",
        "007": "7",
        "1.005": "1.01",
        "-1.005": "-1.01",
    }
    accepted |= {"999999.994": "999999.99", "0." + "4" * 60: "0.44"}
    rejected = [
        "999999.995",
        "1e3",
        "+5",
        " 5",
        "5\n",
        "1,000",
        "1.2.3",
        ".",
        "-",
        "",
        "٥",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in accepted.items()
    } | dict.fromkeys(rejected)
    assert_maps(
        spark, lambda text: parsing.parse_decimal(text, "decimal(8,2)"), expected
    )


def test_empty_commission_parses_as_zero_and_null_stays_null(spark):
    expected = {
        "": Decimal(0),
        None: None,
        ".15": Decimal("0.15"),
        "0.995": None,
        "15%": None,
    }
    assert_maps(
        spark,
        lambda text: parsing.parse_decimal_or_zero(text, "decimal(2,2)"),
        expected,
    )


def test_parse_integer_validates_digit_count_and_sign(spark):
    expected = {"007": 7, "-999": -999, "0007": None, "7.0": None, "": None}
    assert_maps(spark, lambda text: parsing.parse_integer(text, "int", 3), expected)
    assert_maps(
        spark,
        lambda text: parsing.parse_integer(text, "int", 3, signed=False),
        {"-1": None},
    )


def test_normalize_phone_strips_first_group_and_dots(spark):
    expected = {
        "7.123.4567": "+11234567",
        "555": "+1555",
        ".5": "+15",
        "5.": "+1",
        None: None,
    }
    assert_maps(spark, lambda text: contacts.normalize_phone(text, "+1"), expected)


def test_full_name_preserves_whitespace_and_propagates_nulls(spark):
    assert_maps(
        spark, lambda name: contacts.full_name(name, name), {"a ": "a  a ", None: None}
    )


def test_company_contact_requires_exact_email_domain_and_phone_prefix(spark):
    contact_rows = [
        ("a@kit.example", "+359", False),
        ("a@KIT.Example", "+3591", False),
        ("a@\u212ait.example", "+359", True),
        ("a@kitxexample", "+359", True),
        ("a@kit.example.org", "+359", True),
        ("a@kit.example", " +359", True),
    ]
    contacts_df = make_df(
        spark,
        {"email": "string", "phone_number": "string", "bad": "boolean"},
        contact_rows,
    )
    is_non_company = contacts.has_non_company_contact(
        Settings(mail_domain="kit.example")
    )
    assert rows(contacts_df.withColumn("bad", is_non_company)) == contact_rows


def test_tenure_band_changes_on_hire_anniversary(spark):
    expected = {
        date(2027, 1, 1): "Less than 1 year",
        date(2025, 1, 2): "Less than 1 year",
        date(2025, 1, 1): "1-3 years",
        date(2022, 1, 2): "1-3 years",
        date(2022, 1, 1): "4-6 years",
        date(2019, 1, 1): "7-10 years",
        date(2015, 1, 2): "7-10 years",
        date(2015, 1, 1): "10+ years",
        None: None,
    }
    as_of = dates.timestamp_ntz_literal(datetime(2026, 1, 1))
    assert_maps(
        spark, lambda hire_date: labels.tenure_band(hire_date, as_of), expected, "date"
    )


def test_leap_day_hire_anniversary_is_march_first_in_non_leap_years(spark):
    expected = {
        date(2025, 2, 28): "Less than 1 year",
        date(2025, 3, 1): "1-3 years",
        date(2028, 2, 28): "1-3 years",
        date(2028, 2, 29): "4-6 years",
    }
    hire_date = lit(date(2024, 2, 29))
    assert_maps(
        spark, lambda as_of: labels.tenure_band(hire_date, as_of), expected, "date"
    )


def test_job_category_uses_first_match_and_ignores_ascii_case(spark):
    expected = {
        "Assistant Manager": "Management",
        "vicePRESIDENT": "Management",
        "Clerk to the accountants": "Technical/Professional",
        "stock clerk": "Clerical/Support",
        "Cler\u212a": "Other",
        "": "Other",
    }
    assert_maps(spark, labels.job_category, expected)


def test_row_hash_uses_canonical_string_of_each_value(spark):
    dst_gap_timestamp = dates.timestamp_ntz_literal(datetime(2018, 11, 4))
    values = [lit("Zoë"), lit(None), lit(0.1).cast("decimal(2,2)"), dst_gap_timestamp]
    expected = hashlib.md5("Zoë0.102018-11-04 00:00:00".encode()).hexdigest()
    assert rows(spark.range(1).select(keys.row_hash(*values))) == [(expected,)]


@pytest.mark.parametrize(
    "time", [datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 1, 1, 0, 0, 0, 5)]
)
def test_timestamp_ntz_literal_rejects_time_zones_and_fractional_seconds(time):
    with pytest.raises(ValueError, match="whole seconds"):
        dates.timestamp_ntz_literal(time)


def test_time_dimension_matches_python_calendar(spark):
    def build_expected_row(day: date) -> tuple:
        date_key = f"{day:%Y%m%d}"
        quarter = (day.month + 2) // 3
        date_parts = (
            day.year,
            quarter,
            day.month,
            day.isocalendar().week,
            day.day,
            f"{day:%A}",
        )
        return (
            str(zlib.crc32(date_key.encode())),
            date_key,
            day,
            *date_parts,
            day.year,
            quarter,
        )

    time_dim_df = Calendar(1995, 2024).time_dim(spark)
    assert rows(time_dim_df) == [
        build_expected_row(date(1995, 1, 1) + timedelta(n)) for n in range(10_958)
    ]
    assert Calendar.of(time_dim_df) == Calendar(1995, 2024)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-99_999_999, 99_999_999), st.integers(-99, 99)),
        min_size=30,
    )
)
def test_yearly_pay_is_exact_and_overflow_is_detected(spark, cents_and_percents):
    boundary_cases = [
        (10**11 // (12 * (100 + p)) + offset, p)
        for p in range(100)
        for offset in (0, 1)
    ]
    pay_rows = [
        (Decimal(c) / 100, Decimal(p) / 100)
        for c, p in cents_and_percents + boundary_cases
    ]
    pay_df = make_df(
        spark, {"monthly": "decimal(8,2)", "share": "decimal(2,2)"}, pay_rows
    )
    input_cols = col("monthly"), col("share")
    actual_df = pay_df.select(
        "*", money.pay_overflows(*input_cols), *money.yearly_pay(*input_cols).values()
    )
    for monthly_salary, commission_pct, overflows, *amounts in rows(actual_df):
        bonus = (12 * monthly_salary * commission_pct).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        expected = [12 * monthly_salary, bonus, 12 * monthly_salary + bonus]
        assert overflows == any(abs(amount) >= 10**7 for amount in expected)
        assert overflows or amounts == expected


def test_currency_conversion_is_unrounded_and_null_for_unknown_regions(spark):
    amounts = [("Africa", Decimal("0.01")), ("africa", Decimal(1)), (None, Decimal(1))]
    report_df = make_df(
        spark, {"region_name": "string", "pay": "decimal(9,2)"}, amounts
    )
    assert rows(
        currency.with_currency(report_df, ["pay"], eur=True), "pay", "currency"
    ) == [
        (Decimal("0.00048"), "EUR"),
        (None, "EUR"),
        (None, "EUR"),
    ]
    local_currency_df = currency.with_currency(report_df, ["pay"], eur=False)
    assert rows(local_currency_df, "currency") == [("ZAR",), (None,), (None,)]


@pytest.mark.parametrize("present", ["region_name", "pay"])
def test_currency_conversion_error_names_missing_column(spark, present):
    missing_column = {"region_name": "pay", "pay": "region_name"}[present]
    with pytest.raises(ValueError, match=missing_column):
        currency.with_currency(spark.range(1).toDF(present), ["pay"], eur=True)


def reference_split_line(line: str) -> list[str | None] | None:
    """Split a CSV line into fields character by character; return ``None`` on invalid quoting."""
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ",":
            fields.append(None if text == "\\N" else text)
            state, text = "start", ""
        elif char == '"' and state != "bare":
            state, text = "quoted", text + char if state == "closed" else text
        elif char == '"' or state == "closed":
            return None
        else:
            state, text = "bare", text + char
    return fields if state == "start" else None
