"""Tests for line deduplication against an in-memory reference, and for compaction and recovery of index runs."""

import random
from collections import defaultdict

import pytest

from cupel.llm.lines import LineIndex, deduplicate_lines
from cupel.llm.queries import repeated_lines
from cupel.session import session_settings
from cupel.sources.buckets import BUCKET_ORDERING_CONF
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    get_report_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_plan_scales,
    make_df,
    sort_nulls_first,
    get_physical_plan,
    rows_of,
)

FOOTER = "All rights reserved, everywhere"
# Synthetic test data: variants that normalise to the same key, near misses, and keys of 19 and 20 code points.
LINES = [
    FOOTER,
    f" \t{FOOTER.upper()}\r",
    f"{FOOTER} ",
    "É" * 20,
    "é" * 20,
    "😀" * 19,
    f" {'x' * 19} ",
    "",
]


def reference_deduplicate_lines(rows):
    def normalise(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    retained_doc_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_doc_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), *COLLIDING_COLUMN_NAMES, len(
            lines
        ), len(lines) - len(retained_lines)


def make_synthetic_rows():
    rng = random.Random(0)
    lines = LINES * 20 + [
        f"a line that only a few documents hold, {i}" for i in range(300)
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(9))))
        for doc_id in range(300)
    ]


@pytest.mark.parametrize(
    ("batches", "odd"),
    [(1, []), (5, []), (4, [*EDGE_CASE_ROWS, (None, FOOTER), (7, FOOTER)])],
)
def test_result_is_independent_of_batch_count(spark, as_at_scale, batches, odd):
    rows = make_synthetic_rows() + odd
    deduplicated_df = deduplicate_lines(documents(spark, rows), batches=batches)
    assert_plan_scales(deduplicated_df)
    assert rows_of(deduplicated_df) == sort_nulls_first(
        reference_deduplicate_lines(rows)
    )


def test_batches_with_interleaved_ids_are_compacted_by_level_and_survive_restart(
    spark, workspace
):
    rows = make_synthetic_rows()
    for batch_id in [0, 1, 2, 1, 3, 4, 4, 5, 6]:
        LineIndex(workspace, fan_in=2).add(
            documents(spark, rows[batch_id::7]), batch_id
        )
    spark.sql(f"DROP DATABASE {workspace.name} CASCADE")
    index = LineIndex(workspace, fan_in=2)
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 5, 1), (6, 6, 0)]
    assert rows_of(index.strip(documents(spark, rows))) == sort_nulls_first(
        reference_deduplicate_lines(rows)
    )


def test_batch_merge_does_not_shuffle_or_sort_existing_runs(spark, workspace):
    index = LineIndex(workspace)
    index.add(documents(spark, [(doc_id, FOOTER) for doc_id in (7, 8, 9)]), 0)
    batch_df = make_df(
        spark, [(1, FOOTER), (2, "a line that is new to the index")], DOCS_SCHEMA
    )
    with session_settings(spark, BUCKET_ORDERING_CONF):
        entries_df = index.unsettled(index.lines_of(batch_df))
        plan = get_physical_plan(entries_df)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert (plan.count("Sort ["), plan.count("Exchange")) == (1, 2)
    assert rows_of(entries_df.select("docs", "keeper")) == [(1, 2)]


def test_processes_document_with_many_lines_in_linear_time(spark):
    rows = [(1, f"{FOOTER}\nshort\n" * 200_000), (2, FOOTER), (3, FOOTER)]
    assert rows_of(
        deduplicate_lines(documents(spark, rows), batches=1)
    ) == sort_nulls_first(reference_deduplicate_lines(rows))


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, odd_corpus):
    assert_matches_sql(
        repeated_lines(spark, odd_corpus), get_report_sql("repeated_lines"), odd_corpus
    )
