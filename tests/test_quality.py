"""Tests for profiling, data quality audits and quarantine, on datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5, when

from cupel.functions import parse_number
from cupel.quality import csv_files, formats, integrity, profile
from cupel.quality.drift import measure_drift
from cupel.quality.quarantine import QuarantineSink, route_rows
from tests.support import evaluate, make_df, rows_of, shuffles_of

LINES_SCHEMA = "file_name string, line_id int, line_text string"


def test_profile_includes_all_null_columns_and_empty_tables(spark):
    df = make_df(
        spark,
        [(text, None) for text in ["a", "a", " a", "  ", "", "é😀é", None]],
        "text string, void int",
    )
    assert rows_of(
        profile.profile_columns({"t": df, "empty": make_df(spark, [], "x string")})
    ) == [
        ("empty", "x", 0, 0, 0, 0, 0, 0, None),
        ("t", "text", 7, 1, 2, 1, 1, 5, 3),
        ("t", "void", 7, 7, 0, 0, 0, 0, None),
    ]


def test_profile_task_size_stays_bounded_as_table_grows(spark, workspace, tiny_tasks):
    for num_rows in (4_000, 12_000):
        df = workspace.keep(
            spark.range(num_rows).select(md5(col("id").cast("string")).alias("code"))
        )
        with shuffles_of(spark) as shuffles:
            assert profile.profile_columns({"t": df}).first().distinct_count == num_rows
        assert max(num_records / num_tasks for num_tasks, num_records in shuffles) < 700


def test_suggested_types_preserve_leading_zeros(spark):
    rows = [
        ("007", " 1", "1.5", "2024-02-29"),
        ("008", "-2", "2", "2023-02-29"),
        ("9", "x", "", "2024-01-01"),
    ]
    suggestions_df = profile.suggest_types(
        {"t": make_df(spark, rows, "code string, n string, x string, day string")}
    )
    types = dict(suggestions_df.select("column_name", "suggested_type").collect())
    assert types == {"code": "string", "n": "bigint", "x": "double", "day": "date"}


def test_sketch_estimates_are_within_error_bounds(spark):
    id_col = col("id")
    key = (
        when(id_col % 3 == 0, "hot")
        .when(id_col % 150 == 1, "")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(150_000).select(
        key.alias("key"), lit(None).cast("string").alias("void")
    )
    assert rows_of(profile.estimate_distinct({"t": df})) == [
        ("t", "key", 150_000, pytest.approx(99_002, rel=0.03)),
        ("t", "void", 0, 0),
    ]
    heavy_hitters = dict(
        profile.find_dominant_values({"t": df})
        .select("key_value", "count_estimate")
        .collect()
    )
    assert heavy_hitters == pytest.approx({"hot": 50_000, "": 1_000}, abs=75)
    quantiles_df = profile.estimate_quantiles(
        spark.range(150_000), "id", [], {"low": 0.01, "high": 0.99}
    )
    assert tuple(quantiles_df.first()) == pytest.approx(
        (150_000, 1_500, 148_500), abs=31
    )


def test_count_date_formats_reports_ambiguous_dates(spark):
    date_strings = [
        "03/04/2024",
        " 04/04/2024",
        "13/04/2024",
        "04/13/2024",
        "soon",
        " ",
        None,
    ]
    df = make_df(spark, [(text,) for text in date_strings], "day string")
    format_counts_df = formats.count_date_formats(
        df, "day", ["dd/MM/yyyy", "MM/dd/yyyy"]
    )
    assert rows_of(format_counts_df) == [
        ("MM/dd/yyyy", 1, 0, date(2024, 4, 13), date(2024, 4, 13)),
        ("dd/MM/yyyy", 3, 1, date(2024, 4, 3), date(2024, 4, 13)),
        ("missing", 2, 0, None, None),
        ("unparsed", 1, 0, None, None),
    ]


def test_detect_parse_risk_classifies_numeric_strings(spark):
    cases = {
        "(x)": "unparsed",
        "(1e5)": "lost_sign",
        "−5": "lost_sign",
        "1.2E+3": "exponent",
        "Cr. 70": "stray_dot",
    }
    cases |= {
        "1.234,56 €": "decimal_comma",
        **dict.fromkeys(["1,234", "1,2,345", "-5", "", None]),
    }
    risk_col = formats.detect_parse_risk(col("value"), parse_number(col("value")))
    assert evaluate(spark, risk_col, list(cases)) == list(cases.values())


def test_integrity_checks_report_dropped_rows_conflicts_and_orphans(
    spark, either_scale
):
    rows = [("a", "p", "x")] * 30 + [("a", "p", None), ("a", None, "x")]
    rows += [("b", "q", "x"), ("c", "r", "x"), (None, "s", "x")]
    child_df = make_df(spark, rows, "id string, parent string, note string")
    assert rows_of(
        integrity.reconcile_row_counts(child_df, "id", ["id", "parent"])
    ) == [(35, 2, 29, 1, 3)]
    assert rows_of(integrity.find_conflicts(child_df, "id")) == [
        ("a", 32, 3, "parent,note")
    ]
    parent_df = make_df(
        spark, [("p", None), ("p", "o"), ("q", None)], "parent string, owner string"
    )
    orphans_df = integrity.find_orphans(
        child_df, "id", parent_df, "parent", ["parent", "owner"]
    )
    assert rows_of(orphans_df) == [("q", 1, "dropped"), ("r", 1, "absent")]


def test_drift_compares_each_batch_with_previous_batch(spark):
    rows = [(1, "A"), (1, None), (4, " a"), (4, ""), (4, None), (4, None), (9, "z")]
    assert rows_of(
        measure_drift(
            make_df(spark, rows, "number int, code string"), "number", ["code"]
        )
    ) == [
        (1, "code", 2, 0.5, None, None),
        (4, "code", 4, 0.5, 1, 0.25),
        (9, "code", 1, 0.0, 1, 1.0),
    ]


def test_classifies_every_csv_line_and_finds_malformed_lines(spark):
    lines = [
        ("a", line_id, text)
        for line_id, text in enumerate(["x,y", '"1,2",', "1", ",,", " \t", "x,y"])
    ]
    lines_df = make_df(spark, [*lines, ("b", 9, "x")], LINES_SCHEMA)
    manifest_df = csv_files.count_line_classes(lines_df)
    assert rows_of(manifest_df) == [("a", 2, 2, 1, 1, 1), ("b", 1, 0, 0, 0, 0)]
    malformed_df = csv_files.find_malformed_lines(lines_df, manifest_df)
    assert rows_of(malformed_df.select("line_id", "line_class")) == [
        (2, "short"),
        (3, "long"),
    ]


def test_compare_headers_detects_header_drift(spark):
    headers = {
        "respelt": '"SLIP, NO.", memo',
        "swapped": "Memo,Slip No",
        "other": "Slip No,Réf.,Réf.",
    }
    lines_df = make_df(
        spark, [(name, 0, text) for name, text in headers.items()], LINES_SCHEMA
    )
    assert rows_of(csv_files.compare_headers(lines_df, ["slip_no", "memo"])) == [
        ("other", False, "memo", "réf,réf", 0),
        ("respelt", True, None, None, 0),
        ("swapped", False, None, None, 2),
    ]


def test_quarantine_sink_is_idempotent_on_batch_replay(spark, workspace):
    def make_routed_df(*numbers):
        df = make_df(spark, [(number,) for number in numbers], "n int")
        return route_rows(df, {"negative": col("n") < 0, "odd": col("n") % 2 != 0})

    sink = QuarantineSink(workspace.root)
    for batch_id, numbers in [(0, (2, -1)), (1, (None, 3)), (1, (None, 3))]:
        sink.write(make_routed_df(*numbers), batch_id)
    assert rows_of(sink.read(spark, make_routed_df().schema)) == [
        (None, None, "accepted"),
        (-1, "negative,odd", "quarantined"),
        (2, None, "accepted"),
        (3, "odd", "quarantined"),
    ]
