"""Test trie-based BPE against naive pairwise merging, and the tokenizer against the ``tokenizers`` library."""

import hashlib
import json
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel import ConfigError
from cupel.llm import bpe
from cupel.llm.bpe import BpeTokenizer
from cupel.llm.bpe_trie import BpeMerges
from cupel.llm.queries import TOKENIZER_FILE, document_tokens, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import make_df, sort_nulls_first, rows_of

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
# Synthetic fragments whose boundaries exercise edge cases in normalization and pre-tokenization.
FRAGMENTS = [
    *"aesSt1.,!'<|> \n\t\x0b\x1c\x00×éÉßΣİḰ̸ \u0085　😀",
    "'ll",
    "the",
    "ing",
    "</w>",
]
FRAGMENTS += ["\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "ж", "語"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "ᄀ", "ᅡ"]
TEXTS = st.lists(
    st.text(max_size=20)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=8,
)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def both(name):
    return BpeTokenizer(get_tokenizer_path(name)).codec, Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    return symbols


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(),
    st.sets(st.text("ab", min_size=1, max_size=14), max_size=20),
    st.sampled_from(["", "</w>"]),
)
def test_trie_encoding_matches_pairwise_merging(rng, words, suffix):
    tokens = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"]))
    merges = []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if "<" not in left and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    encoded = BpeMerges(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, suffix
    ).encode_words(words)
    tokens_by_word = {
        word: [tokens[token_id] for token_id in ids] for word, ids in encoded.items()
    }
    assert tokens_by_word == {
        word: reference_bpe_merge([*word[:-1], word[-1] + suffix], merges)
        for word in words
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(text_ids, skip_special_tokens=False) for text_ids in expected
    ]


def test_encodes_very_long_word_in_linear_time():
    codec, reference = both(TOKENIZER_FILE)
    word = "".join(random.Random(0).choices("aeinrst", k=500_000))
    assert codec.encode(pa.array([word])).to_pylist() == [reference.encode(word).ids]


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 5)
    codec, reference = both(TOKENIZER_FILE)
    for step in range(1, 12):
        text = " ".join(f"word{i * step % 17}" for i in range(9))
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BpeTokenizer(get_tokenizer_path(TOKENIZER_FILES[1]))
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("key", "token_ids")
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df))
    assert rows_of(decoded_df.drop("token_ids")) == [
        (*row, row[1] or "") for row in rows_of(docs_df.drop("token_ids"))
    ]
    assert tokenizer.encode(docs_df.limit(0)).isEmpty()
    invalid_ids_df = make_df(
        spark, [(None,), ([64, -1, None, 10**6, 127],)], "token_ids array<int>"
    )
    assert rows_of(tokenizer.decode(invalid_ids_df).select("decoded")) == [
        ("",),
        ("a�",),
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(get_tokenizer_path(TOKENIZER_FILE)).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ConfigError, match="not supported: normalizer"):
        BpeTokenizer(str(tmp_path / "other.json"))


def test_document_tokens_report_matches_reference_tokenizer(spark, odd_corpus):
    reference, expected = both(TOKENIZER_FILE)[1], []
    for row in read_table(spark, odd_corpus, "documents").collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert rows_of(document_tokens(spark, odd_corpus)) == sort_nulls_first(expected)
