import math
import re
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotmart.functions import dates, keys, numeric, parsing, text


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("v")
    )
    return [row[0] for row in df.select(function(F.col("v"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_currency(spark):
    # These malformed amounts are synthetic test data.
    malformed = [
        "Rp -",
        "Rp5.000,-",
        "-Rp 1.000",
        "(5.000)",
        "5 000",
        "rrpp5",
        "1_000",
        str(2**63),
    ]
    cases = {
        **dict.fromkeys(
            ["Rp5.000", "RP 5,000", "Rp. 5.000", "5000", " rp5.000\xa0"], 5000
        ),
        **dict.fromkeys([None, "", " ", "Rp", "Rp .,"], 0),
        **dict.fromkeys(["-Rp1.000", "Rp-1.000", "Rp -1.000"], -1000),
        **dict.fromkeys(malformed),
        "Rp5.000,50": 500050,
        str(-(2**63)): -(2**63),
    }
    assert_cases(spark, parsing.parse_currency, cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("rRpP.,+- 019\n\xa0", max_size=7), min_size=40, max_size=60))
def test_parse_currency_matches_python_reference(spark, values):
    def parse_reference(value):
        digits = re.sub("[.,]", "", re.sub("rp", "", value.lower())).strip() or "0"
        return int(digits) if re.fullmatch("[+-]?[0-9]+", digits) else None

    assert apply_column_function(spark, parsing.parse_currency, values) == [
        parse_reference(value) for value in values
    ]


def test_parse_date_matches_strptime(spark):
    def parse_reference(value):
        try:
            return datetime.strptime(value, "%d/%m/%y").date()
        except ValueError:
            return None

    days = ("0", "1", "09", "28", "29", "30", "31", "32")
    months = ("0", "1", "02", "4", "12", "13")
    values = [
        f"{d}/{m}/{y}"
        for d in days
        for m in months
        for y in ("00", "23", "24", "68", "69")
    ]
    assert_cases(
        spark,
        parsing.parse_day_first_date,
        {value: parse_reference(value) for value in values},
    )


def test_parse_date_requires_full_format_match(spark):
    malformed = [
        "01/02/2025",
        "2025-02-01",
        "1/2/5",
        "",
        " 1/2/25",
        "1/2/25\n",
        "1-2-25",
        None,
    ]
    assert_cases(spark, parsing.parse_day_first_date, dict.fromkeys(malformed))


def test_parse_integer_and_decimal(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "dua", "1,5", "1e3", "NaN", "5.", ".5", "1\x00", str(2**63)]
    )
    assert_cases(
        spark,
        parsing.parse_integer,
        {" +7\xa0": 7, "-0": 0, "1.0": None, **invalid_cases},
    )
    assert_cases(
        spark,
        parsing.parse_decimal,
        {"\t-9.5 ": -9.5, "38": 38.0, "1d": None, **invalid_cases},
    )


def test_strip_and_is_blank_match_python_whitespace_rules(spark):
    whitespace = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
    non_whitespace = ["\x00", "\x1b", "\N{ZERO WIDTH SPACE}", "\N{BOM}", chr(0x180E)]
    values = [
        template.format(c)
        for c in whitespace + non_whitespace
        for template in ("{}a", "a{}", "a{}b", "{}")
    ]
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, text.is_blank, values) == [
        not value.strip() for value in values
    ]


def test_normalize_text(spark):
    cases = {
        "\t Bu  Ani \n": "bu  ani",
        "D\xc9P\xd4T": "d\xe9p\xf4t",
        None: "",
        " ": "",
    }
    assert_cases(spark, text.normalize_text, cases)


def test_week_end_returns_sunday(spark):
    cases = {
        date(2025, 1, day): date(2025, 1, 5 if day <= 5 else 12) for day in range(1, 13)
    }
    assert_cases(spark, dates.week_end, cases, "date")


def test_non_finite_values(spark):
    non_finite = [None, math.nan, math.inf, -math.inf]
    assert apply_column_function(
        spark, numeric.zero_non_finite, [*non_finite, -2.0], "double"
    ) == [0, 0, 0, 0, -2]
    assert (
        apply_column_function(spark, numeric.finite_or_null, non_finite, "double")
        == [None] * 4
    )


def test_inverse_log_clips_at_zero(spark):
    actual = apply_column_function(
        spark,
        numeric.inverse_log_clip,
        [-0.5, 0.0, math.log(11), 800.0, None],
        "double",
    )
    assert actual == pytest.approx([0, 0, 10, math.inf, None])


def test_round_measure_scales_then_rounds_half_to_even(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, None: None, math.inf: None}
    assert_cases(spark, numeric.round_measure, cases, "double")


def test_row_digest_distinguishes_null_from_empty_and_preserves_column_boundaries(
    spark,
):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(keys.row_digest(["x", "y"])).distinct().count() == len(pairs)


def test_service_key_rejects_invalid_width(spark):
    with pytest.raises(ValueError):
        keys.service_key(F.lit("antar"), digits=33)
