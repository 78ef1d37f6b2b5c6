"""Tests for column expressions with ANSI mode enabled and disabled."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, regexp_extract_all

from caremarts.functions.arrays import count_below, prefix_scan
from caremarts.functions.dates import cast_date, flag_within, parse_date_any
from caremarts.functions.draws import assign_cohort
from caremarts.functions.money import apply_rate
from caremarts.functions.text import code_to_string, comparable, format_id, is_blank
from tests.tables import create_df

SAMPLE_DATE = date(2024, 1, 5)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, settings, request):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, data_type, cases):
        df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_cases


def test_admission_dates_parse_strictly(check):
    malformed = [
        "1/5/2024",
        "2024-1-5",
        "2024-01-05 10:00",
        " 2024-01-05",
        "2024-01-05\n",
        "",
    ]
    invalid = [
        "02/30/2024",
        "13/01/2024",
        "2023-02-29",
        "-2024-01-05",
        "+12024-01-05",
        None,
    ]
    cases = {
        "2024-01-05": SAMPLE_DATE,
        "01/05/2024": SAMPLE_DATE,
        **dict.fromkeys(malformed + invalid),
    }
    check(parse_date_any, "string", cases)


def test_discharge_dates_parse_leniently(check):
    valid = [
        "2024-01-05",
        "2024-1-5",
        " 2024-01-05 ",
        "2024-01-05 10:00",
        "2024-01-05Tnoon",
    ]
    invalid = [
        "01/05/2024",
        "2024-02-30",
        "2024-01-05x",
        "2024-01T",
        "20240",
        "n/a",
        "",
        None,
    ]
    partial = {"2024": date(2024, 1, 1), "2024-3": date(2024, 3, 1)}
    check(
        cast_date,
        "string",
        dict.fromkeys(valid, SAMPLE_DATE) | dict.fromkeys(invalid) | partial,
    )


def test_flag_within_has_inclusive_bounds_and_is_never_null(check):
    check(flag_within, "int", {-1: True, 0: True, 30: True, 31: False, None: False})
    check(
        lambda gap: flag_within(gap, 7, 0),
        "int",
        {-1: False, 0: True, 7: True, 8: False},
    )


def test_codes_are_padded_without_truncation(check):
    check(code_to_string, "bigint", {501: "501", None: None})
    padded = {0: "00000", 501: "00501", 123456789: "123456789", -12: "-12", None: None}
    check(lambda code: code_to_string(code, 5), "bigint", padded)


def test_ids_are_padded_without_truncation(check):
    cases = {7: "PROV007", 1000: "PROV1000", -7: "PROV-07", None: None}
    check(lambda number: format_id(number, "PROV"), "bigint", cases)


def test_only_spaces_are_blank_and_only_ascii_is_lowercased(check):
    check(
        is_blank, "string", {None: True, "": True, "  ": True, "\t": False, " x": False}
    )
    check(comparable, "string", {" ÉVA Lund ": "Éva lund", " ": None, None: None})


def test_apply_rate_rounds_half_cents_away_from_zero(check):
    cases = {
        Decimal("2.01"): Decimal("1.01"),
        Decimal("-2.01"): Decimal("-1.01"),
        None: None,
    }
    check(
        lambda amount: apply_rate(amount, lit(Decimal("0.5"))), "decimal(12,2)", cases
    )


def test_assign_cohort_requires_positive_weights():
    with pytest.raises(ValueError, match="positive weight"):
        assign_cohort("id", {"a": 1, "b": 0}, seed=1)


def test_prefix_scan_accumulates_left_to_right_at_any_length(check):
    def build_prefixes(text):
        letters = regexp_extract_all(text, lit("."), 0)
        return prefix_scan(letters, lambda left, right: concat(left, right))

    texts = ["abcdefghi"[:length] for length in range(10)]
    check(build_prefixes, "string", {text: texts[1 : len(text) + 1] for text in texts})


@pytest.mark.parametrize("letters", ["", "b", "bdf", "bdfh"])
def test_binary_search_counts_elements_below_target(check, letters):
    sorted_array = lit(list(letters)).cast("array<string>")
    cases = {
        target: sum(letter < target for letter in letters) for target in "abcdefghi"
    }
    check(lambda target: count_below(sorted_array, target), "string", cases)
