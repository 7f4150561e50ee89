"""Test word hashing, shingling and packed shuffle payloads against plain Python references."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import parcels
from cupel.llm.parcels import PAYLOAD_SCHEMA, ShuffleRoute, pack, pack_one, unpack
from cupel.llm.text import split_words, iter_text_chunks
from cupel.llm.workers import map_batches
from tests.llm.corpora import EDGE_CASE_ROWS, make_shingles, words_of
from tests.support import rows_of

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00\x1c \t\n\x0b ", max_size=60), max_size=6
)


def is_same_grouping(left, right):
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert is_same_grouping(
        words.hashes.tolist(), [word for text in texts for word in words_of(text)]
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * length for length in range(1, 41)
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    hashes, offsets = split_words(pa.array(texts, pa.string())).shingles(width)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [make_shingles(words_of(text), width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunking_keeps_texts_intact_and_in_order():
    batch = pa.record_batch({"text": [text for _, text in EDGE_CASE_ROWS]})
    chunks = list(iter_text_chunks([batch[:0], batch], max_bytes=50))
    assert len(chunks) > 3 and pa.concat_batches(chunks) == batch


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 7, 5_000]),
    st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=9),
    st.booleans(),
)
def test_pack_unpack_round_trip(count, extra_values, mostly_small):
    rng = np.random.default_rng(count)
    values = np.array(
        [*extra_values, 255, 65_535, 2**24 - 1, 2**64 - 1, *range(900 * mostly_small)],
        np.uint64,
    )
    shards = rng.integers(0, 3, count) * 40_000
    columns = list(rng.choice(values, (3, count)))
    packed = pack(shards, columns)
    assert packed["shard"].to_pylist() == sorted(set(shards))
    assert np.array_equal(
        unpack(packed["parcel"], 3),
        np.array(columns)[:, np.argsort(shards, kind="stable")],
    )
    assert np.array_equal(unpack(pa.array([pack_one(columns)]), 3), columns)


def test_multi_hop_shuffle_delivers_all_records_with_bounded_payloads_per_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    route = ShuffleRoute.to(50)

    def emit_payloads(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield from (
                route.send(ids % 50, [ids, -ids]),
                route.send(ids % 7, [ids], settled=True),
            )

    received = defaultdict(list)
    for shard, settled, payload in rows_of(
        route.deliver(
            map_batches(spark.range(0, 2_000, 1, 16), emit_payloads, PAYLOAD_SCHEMA)
        )
    ):
        received[shard, settled].append(payload)
    assert (
        len(route.strides) == 3
        and len(received) == 57
        and max(map(len, received.values())) <= 4
    )
    for (shard, settled), payloads in received.items():
        assert sorted(unpack(pa.array(payloads), 2 - settled)[0]) == list(
            range(shard, 2_000, 7 if settled else 50)
        )
