"""Tests for DivideSkip and the Jaccard self-join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import parcels, shingle_sets
from cupel.llm.divide_skip import InvertedIndex, merge_skip
from cupel.llm.jaccard import JaccardJoin
from cupel.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_words,
    make_shingles,
    get_report_sql,
    words_of,
)
from tests.support import assert_matches_sql, sort_nulls_first, rows_of

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=25)


def brute_force_components(rows, width=5, threshold=Fraction(3, 4)):
    doc_shingles = [make_shingles(words_of(text), width) for _, text in rows]
    groups = [{position} for position in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = groups[a] is not groups[b] and len(doc_shingles[a] & doc_shingles[b])
        if overlap and overlap >= threshold * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_nulls_first(
        (doc_id, len(shingles), component)
        for (doc_id, _), shingles, component in zip(rows, doc_shingles, component_ids)
    )


def make_near_duplicate_rows():
    """Generate a large near-duplicate cluster with outliers, exact duplicates, a chain, near-threshold pairs and a shared passage."""
    rng = random.Random(0)
    template, passage, chain_words = (
        random_words(rng, count) for count in (100, 30, 400)
    )
    texts = [
        replace_random_words(rng, template, rng.choice([0, 1, 1, 2, 2, 3, 4]))
        for _ in range(350)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(rng, rng.randrange(12), 3) for _ in range(120)]
    for _ in range(60):
        original = random_words(rng, rng.randrange(4, 90)) + passage * rng.randrange(2)
        texts += [
            original,
            replace_random_words(rng, original, rng.randrange(3)),
            original[: len(original) * 3 // 4 + 1],
        ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@given(SETS, st.integers(1, 6))
def test_merge_skip_matches_counter(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )
    assert list(merge_skip([[], *map(sorted, sets)], min_count)) == expected


@settings(deadline=None)
@given(
    SETS,
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([1, 40]),
)
def test_index_search_returns_exactly_the_similar_sets(sets, threshold, scale):
    query, *_ = sets = [
        {value * scale + offset for value in values for offset in range(scale)}
        for values in sets
    ]
    index = InvertedIndex(
        [np.array(sorted(values)) for values in sets],
        np.array([len(values) for values in sets]),
        threshold,
    )
    candidate_mask = np.arange(len(sets)) % 4 != 3
    actual = [
        set_id
        for batch in index.search(np.array(sorted(query)), len(query), candidate_mask)
        for set_id in batch
    ]
    assert actual == [
        set_id
        for set_id, values in enumerate(sets)
        if candidate_mask[set_id]
        and len(values & query) >= threshold * len(values | query)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "segment_tokens"),
    [(5, 0.75, 10**5), (5, 0.75, 900), (2, 0.5, 2_000)],
)
def test_groups_match_brute_force(
    spark, as_at_scale, monkeypatch, width, threshold, segment_tokens
):
    monkeypatch.setattr(shingle_sets, "_DRAW", 16)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    rows = make_near_duplicate_rows()
    groups_df = JaccardJoin(width, threshold, segment_tokens).groups(
        documents(spark, rows)
    )
    assert rows_of(groups_df) == brute_force_components(
        rows, width, Fraction(threshold)
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "A row\nWITHOUT an  id"),
        (2, f"{LONG_TEXT} more"),
        (3, "the least"),
        (4, "The least"),
    ]
    rows += [
        (5, "a b c d e f g"),
        (6, "a b c d e f g h"),
        (7, "s t u v w x"),
        (8, "s t u v w x y"),
        (9, ""),
    ]
    docs = documents(spark, rows)
    assert rows_of(JaccardJoin().groups(docs)) == brute_force_components(rows)
    duplicates = {
        (None, "a row without an id"),
        *(row for row in rows if row[0] in (2, 4, 6)),
    }
    expected = {row for row in rows_of(docs) if row[:2] not in duplicates}
    assert rows_of(JaccardJoin().deduplicate(docs)) == sort_nulls_first(expected)


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus),
        get_report_sql("near_duplicate_groups"),
        corpus,
    )
