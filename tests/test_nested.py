"""Tests for flattening nested columns and JSON strings."""

import pytest

from cupel import NameCollisionError
from cupel.operators.json_text import expand_json
from cupel.operators.nested import flatten
from tests.support import make_df, get_physical_plan, rows_of

ORDERS_SCHEMA = (
    "id int, user struct<name: string, home: struct<city: string>>, tags array<string>, "
    "items array<struct<sku: string, lots: array<int>>>, options map<string,string>"
)


def test_flatten_cross_joins_sibling_arrays_and_preserves_parent_rows(spark):
    items = [{"sku": "s1", "lots": [1, 1]}, {"sku": "s2", "lots": []}]
    rows = [
        (1, {"name": "Ana", "home": {"city": "Porto"}}, ["x", "y"], items, {"k": "v"}),
        (2, {"name": "Bo", "home": None}, [], [None], {}),
        (3, None, [None], None, None),
    ]
    flat_df = flatten(make_df(spark, rows, ORDERS_SCHEMA))
    assert flat_df.columns == [
        "id",
        "tags",
        "options",
        "user_name",
        "items_sku",
        "items_lots",
        "user_home_city",
    ]
    assert rows_of(flat_df.drop("options")) == [
        *(
            (1, tag, "Ana", sku, lot, "Porto")
            for tag in "xy"
            for sku, lot in [("s1", 1), ("s1", 1), ("s2", None)]
        ),
        (2, None, "Bo", None, None, None),
        (3, None, None, None, None, None),
    ]
    assert "Exchange" not in get_physical_plan(flat_df)


def test_flatten_handles_nested_arrays_and_dotted_names(spark):
    flat_df = flatten(
        make_df(
            spark,
            [({"x.y": [[1, 2], [], None]},)],
            "`a.b` struct<`x.y`: array<array<int>>>",
        )
    )
    assert flat_df.columns == ["a.b_x.y"]
    assert rows_of(flat_df) == [(None,), (None,), (1,), (2,)]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(NameCollisionError, match="'a_b' and 'a.b'"):
        flatten(make_df(spark, [], "a_b int, a struct<b: int>"))


def test_expand_json_parses_strictly_and_nulls_mismatched_fields(
    spark, either_sql_mode
):
    valid = {
        '{"os": "a\\"\\u00e9", "screen": {"width": 800}, "dark": true}': (
            'a"é',
            True,
            800,
        ),
        ' {"os": {"n": [1, "x"]}, "screen": {"width": "800"}, "dark": "true"}\n': (
            '{"n":[1,"x"]}',
            None,
            None,
        ),
        '{"os": 7, "screen": {"width": 1.5}}': ("7", None, None),
        '{"os": "~", "screen": {"width": 2147483648}}': ("~", None, None),
        '{"os": "a", "os": "b", "screen": {"width": 1, "width": "x"}}': (
            "b",
            None,
            None,
        ),
        '{"os": "a", "os": null, "OS": "c", "screen": "{\\"width\\": 1}"}': (
            None,
            None,
            None,
        ),
        '{"os": "", "screen": [{"width": 1}], "end": 1}': ("", None, None),
        "{}": (None, None, None),
    }
    # Intentionally malformed or non-object JSON.
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"os": "a"}]',
        '{"os": "a"',
        '{"os": "a"} x',
        "{},{}",
        "{}]",
    ]
    invalid += [
        "{'os': 'a'}",
        '{"os": NaN}',
        '{"os": "a",}',
        '{"n": 01}',
        '{},{"end":1}',
    ]
    expected = {text: (True, *values) for text, values in valid.items()}
    expected |= dict.fromkeys(invalid, (False, None, None, None))
    json_df = make_df(spark, [(text,) for text in expected], "text string")
    result_df = expand_json(
        json_df, "text", "os string, screen struct<width: int>, dark boolean", "d", "ok"
    )
    assert result_df.columns == ["text", "ok", "d_os", "d_dark", "d_screen_width"]
    assert {row.text: tuple(row[1:]) for row in result_df.collect()} == expected
