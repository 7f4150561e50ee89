"""Tests for SimHash, the Hamming index and benchmark contamination detection against brute-force results."""

import math
import random
import re
import string

import numpy as np
import pytest

from cupel.llm.decontamination import (
    decontaminate,
    find_contamination,
    add_unique_line_items,
)
from cupel.llm.queries import benchmark_contamination, read_table
from cupel.llm.simhash import HammingIndex, RollingSimHash
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_words,
    make_shingles,
    words_of,
)
from tests.support import make_df, rows_of

ITEMS_SCHEMA = "item_id long, text string"


def collect_matches(matches_df):
    return {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in matches_df.collect()
        if row.matches
    }


@pytest.mark.parametrize("size", [1, 8, 255])
def test_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    hashes[600:1_000] = 2**64 - 1
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert RollingSimHash(hashes).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64).repeat(2)
    queries = rng.choice(fingerprints, 20_000) ^ np.packbits(
        rng.random((20_000, 64)) < (radius + 0.5) / 64
    ).view("u8")
    expected = set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )
    assert set(zip(*HammingIndex(fingerprints, radius).neighbours(queries))) == expected
    assert 5_000 < len(expected) < 35_000


@pytest.mark.parametrize("max_index_bytes", [64 << 20, 300_000])
def test_finds_items_of_any_length_at_any_offset(spark, max_index_bytes):
    rng = random.Random(0)
    items = {
        length: random_words(rng, length) for length in [*range(8, 64), 255, 256, 700]
    }
    rows, expected = list(EDGE_CASE_ROWS), {}
    for length, item in items.items():
        for prefix_len, suffix_len in [(0, 0), (0, 30), (41, 0), (17, 23)]:
            reformatted = ",\n".join(item).upper()
            expected[len(rows)] = [(length, 1.0, prefix_len)]
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *random_words(rng, prefix_len),
                            reformatted,
                            *random_words(rng, suffix_len),
                        ]
                    ),
                )
            )
        rows.append(
            (len(rows), " ".join(rng.sample(item, length) + item[: length // 2]))
        )
    expected[len(rows)] = [(20, 1.0, 120_030), (30, 1.0, 120_000)]
    rows.append((len(rows), " ".join([LONG_TEXT, *items[30], *items[20], *items[30]])))
    item_rows = [(length, " ".join(item)) for length, item in items.items()]
    benchmark = make_df(
        spark,
        [
            *item_rows,
            (999, item_rows[0][1]),
            (1, None),
            (2, ""),
            (3, "a row without an id"),
        ],
        ITEMS_SCHEMA,
    )
    assert (
        collect_matches(
            find_contamination(
                documents(spark, rows), benchmark, max_index_bytes=max_index_bytes
            )
        )
        == expected
    )


def test_finds_most_edited_items_and_reports_exact_similarity(spark):
    rng = random.Random(1)
    template = "which of the following is true of".split()
    items = [template + random_words(rng, 45) for _ in range(100)]
    edited_items = [replace_random_words(rng, item, 1) for item in items]
    rows = [
        (doc_id, " ".join(random_words(rng, 50) + edited + random_words(rng, 50)))
        for doc_id, edited in enumerate(edited_items)
    ]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = collect_matches(find_contamination(documents(spark, rows), benchmark))
    assert len(matches) >= 97

    def total_weight(shingles):
        return sum(
            1
            / (
                1
                + math.log(sum(shingle in shingle_set for shingle_set in item_shingles))
            )
            for shingle in shingles
        )

    item_shingles = [make_shingles(item) for item in items]
    for doc_id, [(item_id, similarity, _)] in matches.items():
        expected = total_weight(
            item_shingles[doc_id] & make_shingles(edited_items[doc_id])
        ) / total_weight(item_shingles[doc_id])
        assert (item_id, similarity) == (doc_id, pytest.approx(expected))


def test_item_split_across_documents_is_not_matched(spark):
    item = random_words(random.Random(2), 40)
    docs = make_df(
        spark,
        [(1, " ".join(item[:20])), (2, " ".join(item[20:]))],
        "doc_id long, text string",
    ).coalesce(1)
    assert (
        collect_matches(
            find_contamination(
                docs, make_df(spark, [(0, " ".join(item))], ITEMS_SCHEMA)
            )
        )
        == {}
    )


def test_line_items_match_unique_lines_but_not_shared_templates(spark):
    template, *lines = (
        " ".join(random_words(random.Random(seed), 15)) for seed in range(5)
    )
    items = [
        (1, "\n".join([template, *lines[:2]])),
        (2, "\n".join([template, *lines[2:]])),
    ]
    benchmark = make_df(spark, items * 2, ITEMS_SCHEMA)
    docs = documents(
        spark, [(1, f"before {template} after"), (2, f"before {lines[3]} after")]
    )
    assert collect_matches(find_contamination(docs, benchmark)) == {}
    assert collect_matches(
        find_contamination(docs, add_unique_line_items(benchmark))
    ) == {2: [(2, 1.0, 1)]}


def test_decontaminate_preserves_clean_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("key", "matches")
    benchmark = make_df(
        spark, [(None, "This row comes three times over; word for word.")], ITEMS_SCHEMA
    )
    assert rows_of(decontaminate(docs, benchmark)) == [
        row for row in rows_of(docs) if "three" not in (row[1] or "")
    ]
    assert rows_of(decontaminate(docs, benchmark.limit(0))) == rows_of(docs)
    assert decontaminate(docs.limit(0), benchmark).isEmpty()


def test_report_matches_brute_force_shingle_search(spark, corpus):
    def load_shingles(table):
        rows = read_table(spark, corpus, table).collect()
        punctuation = f"[{re.escape(string.punctuation)}]"
        return {
            row[0]: make_shingles(words_of(re.sub(punctuation, " ", row.text)))
            for row in rows
        }

    items = load_shingles("benchmark").values()
    expected = {
        doc_id
        for doc_id, shingles in load_shingles("documents").items()
        if any(len(shingles & item) >= 0.75 * len(item) for item in items)
    }
    assert {
        row.doc_id
        for row in benchmark_contamination(spark, corpus)
        .filter("contaminated")
        .collect()
    } == expected
    assert expected
