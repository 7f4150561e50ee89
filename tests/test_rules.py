"""Tests for the configurable transformation rules and for RuleChain."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from cupel import ConfigError, MissingColumnsError, NameCollisionError, RuleChain
from cupel.plans.chain import build_rule_entries
from cupel.plans.preview import preview_rules
from tests.support import UUID_PATTERN, make_df, get_physical_plan, rows_of


@pytest.fixture
def cleaned(spark):
    """Return a function that builds a DataFrame from the given rows and applies one rule to it."""

    def apply_rule(rows, schema, rule, /, **settings):
        return RuleChain.from_config(build_rule_entries((rule, settings)))(
            make_df(spark, rows, schema)
        )

    return apply_rule


def test_trim_strings_removes_only_spaces_and_skips_missing_columns(cleaned):
    rows = [(" \ta  ", " b ", " c ")]
    result = cleaned(
        rows,
        "`a.b` string, b string, c string",
        "trim_strings",
        columns=["a.b", "B", "c", "absent"],
    )
    assert rows_of(result) == [("\ta ", " b ", "c")]


def test_empty_to_null_preserves_whitespace_only_strings(cleaned):
    assert rows_of(
        cleaned([("",), (" ",)], "a string", "empty_to_null", columns=["a"])
    ) == [(None,), (" ",)]


def test_regex_clean_entry_can_read_output_of_earlier_entry(cleaned):
    number_entries = [
        {"name": "raw", "out": "bare", "pattern_remove": "[$]"},
        {"name": "bare", "out": "plain", "pattern_remove": ",", "trim": True},
    ]
    email_entries = [{"name": "mail", "out": "mail", "trim": True, "lowercase": True}]
    rows = [(" $1,000 ", " Ann@Bank.Example ")]
    result = cleaned(
        rows,
        "raw string, mail string",
        "regex_clean",
        number_columns=number_entries,
        email_columns=email_entries,
    )
    assert result.columns == ["raw", "mail", "bare", "plain"]
    assert rows_of(result) == [(" $1,000 ", "ann@bank.example", " 1,000 ", "1000")]


def test_parse_numeric_does_not_cast_numeric_columns_to_string(cleaned):
    entries = [
        {"name": name, "out": name, "cast_type": "double"}
        for name in ("text", "number")
    ]
    result = cleaned(
        [("$5", 12345678.9)],
        "text string, number double",
        "parse_numeric",
        columns=entries,
    )
    assert rows_of(result) == [(5.0, 12345678.9)]


def test_parse_date_truncates_timestamps_to_dates(cleaned):
    entries = [
        {"name": name, "out": name, "formats": ["dd/MM/yyyy HH:mm:ss"]} for name in "ab"
    ]
    rows = [("05/03/2024 23:00:00", datetime(2024, 3, 6, 23))]
    result = cleaned(rows, "a string, b timestamp_ntz", "parse_date", columns=entries)
    assert rows_of(result) == [(date(2024, 3, 5), date(2024, 3, 6))]


def test_fuzzy_normalize_always_trims(cleaned):
    result = cleaned(
        [(" A,  b ",)],
        "a string",
        "fuzzy_normalize",
        columns=[{"name": "a", "out": "a"}],
    )
    assert rows_of(result) == [("A,  b",)]


def test_null_handling_treats_nan_as_null_but_not_empty_strings(cleaned):
    rows = [(None, 1.0), ("", 2.0), ("a", math.nan), ("b", None)]
    assert rows_of(
        cleaned(rows, "a string, b double", "null_handling", drop_if_null=["a", "b"])
    ) == [("", 2.0)]
    assert (
        cleaned(
            rows, "a string, b double", "null_handling", drop_if_empty=["a"]
        ).count()
        == 2
    )
    assert cleaned(rows, "a string, b double", "null_handling").count() == len(rows)


def test_duplicate_handling_keeps_whole_rows(cleaned):
    rows = [
        (1, "a", None),
        (1, None, "b"),
        (1, "a", None),
        (None, "c", "c"),
        (None, "d", "d"),
    ]
    schema = "id int, x string, y string"
    deduplicated_rows = rows_of(
        cleaned(rows, schema, "duplicate_handling", unique_keys=["id"])
    )
    assert [row[0] for row in deduplicated_rows] == [None, 1]
    assert set(deduplicated_rows) <= set(rows)
    x_descending = [{"name": "x", "descending": True}]
    result = cleaned(
        rows, schema, "duplicate_handling", unique_keys=["id"], order_by=x_descending
    )
    assert rows_of(result) == [(None, "d", "d"), (1, "a", None)]
    assert cleaned(rows, schema, "duplicate_handling").count() == 4


def test_duplicate_handling_supports_map_columns(cleaned):
    rows = [({"k": "v"},), ({"k": "v"},), ({"k": "w"},)]
    assert (
        cleaned(rows, "options map<string,string>", "duplicate_handling").count() == 2
    )


def test_rename_columns_applies_sequentially_and_skips_missing_columns(cleaned):
    result = cleaned(
        [(1, 2)],
        "a int, z int",
        "rename_columns",
        mapping={"a": "b", "b": "c", "q": "r"},
    )
    assert result.columns == ["c", "z"]


def test_standardize_column_case(cleaned):
    schema = "`Customer ID` int, _Cash__Desk int"
    assert cleaned(
        [], schema, "standardize_column_case", format="snake_case"
    ).columns == ["customer_id", "cash_desk"]
    assert cleaned([], schema, "standardize_column_case").columns == [
        "customer id",
        "_cash__desk",
    ]
    with pytest.raises(NameCollisionError, match="'a b' and 'a_b'"):
        cleaned(
            [], "`a b` int, a_b int", "standardize_column_case", format="snake_case"
        )


def test_fill_missing_replaces_only_nulls(cleaned, either_sql_mode):
    fill_values = {"text": 0, "rate": 1, "whole": 0.5, "day": "2024-01-01"}
    entries = [{"name": name, "value": value} for name, value in fill_values.items()]
    rows = [(None, None, None, None), ("", math.nan, 2, date(2020, 1, 1))]
    schema = "text string, rate double, whole int, day date"
    filled_row, unchanged_row = cleaned(
        rows, schema, "fill_missing", columns=entries
    ).collect()
    assert tuple(filled_row) == ("0", 1.0, 0.5, date(2024, 1, 1))
    assert unchanged_row.text == "" and math.isnan(unchanged_row.rate)


def test_fill_missing_rejects_value_of_incompatible_type(cleaned):
    with pytest.raises(PySparkException, match="cannot fill the int column age"):
        cleaned(
            [(None,)],
            "age int",
            "fill_missing",
            columns=[{"name": "age", "value": "old"}],
        ).collect()


def test_fill_from_history_forward_fills_nulls(cleaned):
    rows = [("k", 1, None), ("k", 2, "x"), ("k", 3, None)]
    settings = {"keys": ["id"], "order_by": ["at"], "columns": ["v"]}
    result = cleaned(
        rows, "id string, at int, v string", "fill_from_history", **settings
    )
    assert rows_of(result) == [("k", 1, None), ("k", 2, "x"), ("k", 3, "x")]


def test_outlier_capping_preserves_column_type(cleaned, either_sql_mode):
    entries = [{"name": name, "min": 0, "max": 10} for name in ("n", "text")]
    result = cleaned(
        [(-1, "11"), (11, "x"), (None, "5")],
        "n int, text string",
        "outlier_capping",
        columns=entries,
    )
    assert rows_of(result) == [(None, "5"), (0, "10"), (10, "x")]


def test_outlier_capping_parses_string_bounds(cleaned):
    entries = [
        {"name": "n", "min": None, "max": "1e3"},
        {"name": "day", "min": "2024-01-01", "max": "2024-12-31"},
    ]
    rows = [(5_000, date(1900, 1, 1)), (-5_000, date(2024, 3, 5))]
    result = cleaned(rows, "n int, day date", "outlier_capping", columns=entries)
    assert result.dtypes == [("n", "int"), ("day", "date")]
    assert rows_of(result) == [(-5_000, date(2024, 3, 5)), (1_000, date(2024, 1, 1))]


def test_surrogate_key_is_random_uuid_or_hash_of_key_columns(cleaned):
    rows = [(1,), (1,), (2,)]
    uuid_df = cleaned(rows, "id int", "surrogate_key")
    assert (
        uuid_df.filter(uuid_df.surrogate_key.rlike(f"^{UUID_PATTERN}$"))
        .distinct()
        .count()
        == 3
    )
    assert (
        cleaned(
            rows, "id int", "surrogate_key", column="sk", method="hash", keys=["id"]
        )
        .distinct()
        .count()
        == 2
    )


def test_select_columns_reorders_and_skips_missing_columns(cleaned):
    assert cleaned(
        [], "a int, b int, c int", "select_columns", columns=["c", "absent", "a"]
    ).columns == ["c", "a"]


def test_json_key_default_leaves_existing_columns_unchanged(cleaned):
    entries = [
        {"name": "Tier", "default": "basic"},
        {"name": "band", "default": 0},
        {"name": "note"},
    ]
    result = cleaned([(None,)], "tier string", "json_key_default", columns=entries)
    assert result.dtypes == [("tier", "string"), ("band", "int"), ("note", "string")]
    assert rows_of(result) == [(None, 0, None)]


def test_array_size_validation_nulls_only_empty_collections(cleaned, either_sql_mode):
    rows = [(1, [], {}), (2, [None], {"k": None}), (3, None, None)]
    schema = "id int, tags array<string>, options map<string,string>"
    result = cleaned(
        rows, schema, "array_size_validation", columns=["tags", "options", "absent"]
    )
    assert rows_of(result) == [(1, None, None), *rows[1:]]


def test_schema_validation_runs_when_disabled_and_reports_all_missing_columns(spark):
    entry = {
        "order": 1,
        "schema_validation": {
            "enabled": False,
            "required_columns": ["ID", "home", "city"],
        },
    }
    with pytest.raises(MissingColumnsError) as exc_info:
        RuleChain.from_config([entry])(
            make_df(spark, [], "id int, home struct<city: string>")
        )
    assert exc_info.value.columns == ["ID", "city"]


def test_rules_run_by_order_number_and_only_if_enabled(spark):
    chain = RuleChain.from_config(
        [
            {
                "order": 30,
                "fill_missing": {
                    "enabled": True,
                    "columns": [{"name": "n", "value": -1}],
                },
            },
            {"order": 10, "null_handling": {"drop_if_null": ["n"]}},
            {
                "order": 20,
                "outlier_capping": {
                    "enabled": True,
                    "columns": [{"name": "n", "min": 0, "max": 9}],
                },
            },
        ]
    )
    assert rows_of(chain(make_df(spark, [(None,), (-5,)], "n int"))) == [(-1,), (0,)]


def test_preview_reports_row_counts_and_value_changes_per_rule(spark):
    rules = build_rule_entries(
        ("trim_strings", {"columns": ["absent"]}),
        ("flatten_json", {}),
        ("trim_strings", {"columns": ["Text"]}),
        ("standardize_column_case", {}),
        (
            "parse_numeric",
            {"columns": [{"name": "text", "out": "n", "cast_type": "int"}]},
        ),
        ("fill_missing", {"columns": [{"name": "n", "value": 0}]}),
        ("duplicate_handling", {"unique_keys": ["n"]}),
    )
    df = make_df(spark, [([" 1", "1", "x"],), ([],)], "Text array<string>")
    assert rows_of(preview_rules(df, RuleChain.from_config(rules))) == [
        (20, "flatten_json", None, 4, None, None, None),
        (30, "trim_strings", "Text", 4, 1, 0, 0),
        (50, "parse_numeric", "n", 4, None, 1, 0),
        (60, "fill_missing", "n", 4, 0, 0, 2),
        (70, "duplicate_handling", None, 2, None, None, None),
    ]


def test_chain_plan_has_single_shuffle_and_predicate_pushdown(spark, workspace):
    make_df(
        spark, [("1", " 2 ", "x")], "id string, n string, unused string"
    ).write.parquet(workspace.root)
    rules = build_rule_entries(
        ("trim_strings", {"columns": ["n"]}),
        ("parse_numeric", {"columns": [{"name": "n", "out": "n", "cast_type": "int"}]}),
        ("null_handling", {"drop_if_null": ["id"]}),
        ("duplicate_handling", {"unique_keys": ["id"], "order_by": ["n"]}),
    )
    plan = get_physical_plan(
        RuleChain.from_config(rules)(spark.read.parquet(workspace.root)).select(
            "id", "n"
        )
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "unused" not in plan


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        (
            [
                {"order": 1, "trim_strings": {}},
                {"order": 1, "flatten_json": {"enabled": True}},
            ],
            "share the order number",
        ),
        ([{"trim_strings": {}}], "needs an order number"),
        (
            [{"order": 1, "trim_string": {}}],
            "exactly one known rule, but has trim_string",
        ),
        (
            [{"order": 1, "trim_strings": {}, "flatten_json": {}}],
            "exactly one known rule",
        ),
        (
            build_rule_entries(("trim_strings", {"columns": "name"})),
            "columns must be a list",
        ),
        (
            build_rule_entries(("parse_numeric", {"columns": [{"name": "a"}]})),
            "entry 1: needs out, cast_type",
        ),
        (
            build_rule_entries(
                ("parse_date", {"columns": [{"name": "a", "out": "b"}]})
            ),
            "at least one date format",
        ),
        (
            build_rule_entries(
                (
                    "normalize_status",
                    {"columns": [{"name": "a", "out": "b", "mapping": {True: "y"}}]},
                )
            ),
            "quote yes",
        ),
        (
            build_rule_entries(
                ("outlier_capping", {"columns": [{"name": "a", "min": 2, "max": 1}]})
            ),
            "min 2 above max 1",
        ),
        (
            build_rule_entries(("surrogate_key", {"method": "hash"})),
            "hash with a list of keys",
        ),
    ],
)
def test_invalid_chain_config_is_rejected_at_build_time(entries, complaint):
    with pytest.raises(ConfigError, match=complaint):
        RuleChain.from_config(entries)
