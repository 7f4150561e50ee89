"""Edge-case tests for the data cleaning column expressions."""

import hashlib
import math
from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform, try_to_date
from pyspark.sql.types import StringType

from cupel import functions as fn
from tests.support import evaluate, make_df


@pytest.fixture
def check(spark, either_sql_mode):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, type_name="string"):
        assert (
            dict(
                zip(
                    cases,
                    evaluate(spark, function(col("value")), list(cases), type_name),
                )
            )
            == cases
        )

    return assert_cases


def test_parse_number_keeps_only_digits_dots_and_minus_signs(check):
    valid = {
        "-$1,234.50": -1234.5,
        "+9.00": 9.0,
        "(80)": 80.0,
        "1.234,56": 1.23456,
        "1e5": 15.0,
        "Rs. 500": 0.5,
    }
    check(
        fn.parse_number,
        valid | dict.fromkeys(["80-", "1.2.3", "N/A", "", ".", "-", "１２", None]),
    )


def test_parse_number_truncates_when_parsing_as_int(check):
    valid = {
        "41.0": 41,
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "7.": 7,
        "41 yrs": 41,
        "2147483647.9": 2147483647,
    }
    check(
        lambda text: fn.parse_number(text, "int"),
        valid | dict.fromkeys(["2147483648", "40-49", ".", "-.", None]),
    )


def test_parse_money_handles_accounting_formats(check):
    signs = {
        "(80.00)": -80.0,
        "80.00-": -80.0,
        "−5": -5.0,
        "Dr 12": -12.0,
        "Cr. 70": 70.0,
        "-$1,234.50": -1234.5,
    }
    notations = {
        "1.234,56": 1234.56,
        "12,50": 12.5,
        "17,516": 17516.0,
        "1.2E3": 1200.0,
        "１２": 12.0,
        ".5": 0.5,
    }
    check(
        fn.parse_money,
        signs | notations | dict.fromkeys(["N/A", "1.2.3", "40-49", "", None]),
    )


def test_parse_money_avoids_spurious_signs_and_amounts(check):
    valid = {
        "(USD) 80.00": 80.0,
        "80 (net)": 80.0,
        "USD-EUR 80": 80.0,
        "80 pre-tax": 80.0,
        "1e-2": 0.01,
    }
    valid |= {
        "(USD 80.00)": -80.0,
        "$(80) net": -80.0,
        "USD-80": -80.0,
        "80 USD-": -80.0,
    }
    check(fn.parse_money, valid | dict.fromkeys(["٨٠.50", "1½", "5²"]))


def test_clamp_preserves_null_and_maps_nan_to_upper_bound(check):
    cases = {
        -1.0: 0.0,
        0.0: 0.0,
        4.5: 4.5,
        11.0: 10.0,
        math.nan: 10.0,
        -math.inf: 0.0,
        None: None,
    }
    check(lambda value: fn.clamp(value, 0, 10), cases, "double")


def test_is_finite(check):
    check(
        fn.is_finite,
        {1.0: True, math.nan: False, math.inf: False, -math.inf: False, None: None},
        "double",
    )


def test_parse_date_uses_first_matching_format(check):
    valid = {
        "03/04/2024": date(2024, 4, 3),
        "12/25/2024": date(2024, 12, 25),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "5/3/2024",
        "05/03/24",
        "31/02/2024",
        "2023-02-29",
        " 2024-01-01",
        "2024-01-01\n",
        "0000-01-01",
        "",
        None,
    ]
    check(
        lambda text: fn.parse_date(text, ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"]),
        valid | dict.fromkeys(invalid),
    )


def test_parse_date_falls_back_to_spark_formatter_for_month_names(check):
    check(
        lambda text: fn.parse_date(text, ["d MMM yyyy"]),
        {"5 Mar 2024": date(2024, 3, 5), "5 Mrz 2024": None},
    )


@pytest.mark.parametrize(
    "pattern", ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy HH:mm:ss", "HH:mm dd.MM.yyyy"]
)
def test_fast_date_parser_matches_spark_formatter(spark, pattern):
    field_values = {
        "yyyy": ["1900", "2024", "24"],
        "MM": ["00", "02", "12", "13", "2"],
        "dd": ["00", "29", "31", "32"],
        "HH": ["00", "23", "25"],
        "mm": ["59", "60"],
        "ss": ["59", "60"],
    }
    texts = set()
    for values in product(*field_values.values()):
        text = pattern
        for field, value in zip(field_values, values):
            text = text.replace(field, value)
        texts.add(text)
    comparison = struct(
        fn.date_in_format(col("value"), pattern), try_to_date("value", pattern), "value"
    )
    results = evaluate(spark, comparison, sorted(texts))
    assert [text for actual, expected, text in results if actual != expected] == []
    assert any(actual for actual, _, _ in results)


def test_safe_cast_to_date_requires_year_month_and_day(check):
    valid = dict.fromkeys(
        ["2024-03-05", "2024-3-5", "\t2024-03-05 ", "2024-03-05T10:00:00Z"],
        date(2024, 3, 5),
    )
    invalid = dict.fromkeys(["2024", "2024-03", "05/03/2024", "2024-02-30", "", None])
    check(lambda text: fn.safe_cast(text, StringType(), "date"), valid | invalid)


def test_map_code(check):
    mapping = {"A": "first", "a": "second", " padded": "never", "void": None}
    cases = {
        " a ": "first",
        "Padded": "padded",
        "VOID": None,
        "\ta": "\ta",
        "ÉUR": "éur",
        "  ": "",
        None: None,
    }
    check(lambda text: fn.map_code(text, mapping), cases)


def test_match_key(check):
    check(
        fn.match_key,
        {
            "  O'Neil,   Café_1! ": "oneil caf_1",
            "a\t\nb c": "a bc",
            "?!": "",
            None: None,
        },
    )
    check(
        lambda text: fn.match_key(text, remove_punctuation=False, lowercase=False),
        {" A,\tÉ ": "A, É"},
    )


def test_pattern_masking_digit_extraction_and_id_normalization(check):
    check(
        fn.shape_of,
        {"Cr. 70": "A. 99", "+1 (555)": "+9 (999)", "é１": "é１", "": "", None: None},
    )
    check(fn.digits_of, {"+1 (555) 01": "155501", "１": "", None: None})
    check(fn.bare_id, {" a0000100 ": "A100", "000": "0", "007-002": "7-2", None: None})


def test_csv_splitting_ignores_quoted_delimiters(check):
    check(
        fn.csv_field_count,
        {"": 1, ",": 2, 'a,"b,c",': 3, r'"say \"x,y\"",z': 2, '5",7"': 2},
    )
    check(
        lambda line: transform(fn.csv_fields(line), fn.csv_value),
        {r' a,"",,"b,\"c"': [" a", None, None, 'b,"c']},
    )


def test_hash_key_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("x", "null"),
        (None, None),
        ("X", ""),
    ]
    hashed_df = make_df(spark, pairs, "a string, b string").select(
        fn.hash_key(col("a"), col("b"))
    )
    keys = [key for (key,) in hashed_df.collect()]
    assert len(set(keys)) == len(pairs)
    assert keys[0] == hashlib.sha256(b'{"1":"ab","2":"c"}').hexdigest()


@pytest.mark.parametrize(
    ("name", "tidy", "snake"),
    [
        ("Customer ID", "customer_id", "customer_id"),
        ("firstName", "firstname", "firstname"),
        ("Cash__Desk", "cash__desk", "cash_desk"),
        ("Amount ($)", "amount", "amount"),
        ("_ingest_ts", "ingest_ts", "ingest_ts"),
        ("Café _ Name", "café___name", "café_name"),
    ],
)
def test_column_name_normalization(name, tidy, snake):
    assert (fn.tidy_name(name), fn.snake_name(name)) == (tidy, snake)


@given(st.text())
def test_column_name_normalization_is_idempotent(name):
    for normalize in (fn.tidy_name, fn.snake_name):
        assert normalize(normalize(name)) == normalize(name)
