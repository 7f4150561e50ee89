"""Byte-level BPE encoding and decoding from a tokenizer file, matching the ``tokenizers`` library.

Each task splits its texts into pieces at guaranteed word boundaries and deduplicates the pieces with Arrow. Pieces
missing from the worker's cache are normalised and pre-tokenized into words using the tokenizer file's rules. Those
words are encoded in a single trie traversal (see ``bpe_trie``), and the ids are then gathered for every occurrence.
No shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from cupel.errors import ConfigError
from cupel.llm.arrays import lengths_to_offsets, flatten_list_array, to_list_array
from cupel.llm.bpe_trie import BpeMerges
from cupel.llm.text import WHITE_SPACE
from cupel.llm.workers import apply_model, prepare_workers

# Each worker caches the ids of one to two times this many pieces. Long pieces are not cached.
_REMEMBERED_PIECES = 150_000
_MAX_CACHED_BYTES = 64
# The only word pattern, besides the built-in byte-level one, for which ``_split_into_pieces`` is known to be safe.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Bit flags for the splits that a byte allows: before whitespace, or before sentence punctuation.
_AT_SPACE, _AT_MARK = 1, 2
_SPLIT_BEFORE = bytes(
    _AT_SPACE * (char in WHITE_SPACE) + _AT_MARK * (char in ".,;:!?")
    for char in map(chr, range(256))
)
_SPLIT_AFTER = bytes(
    _AT_SPACE * (value > ord(" ")) + _AT_MARK * bytes([value]).isalnum()
    for value in range(256)
)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_SPLIT_TWO_AFTER = bytes(
    0 if value in (0x80, 0x81, 0x9A, 0xC2) else _AT_SPACE | _AT_MARK
    for value in range(256)
)


class BpeTokenizer:
    """Tokenizer loaded from a ``tokenizer.json``. It does not truncate, pad or add special tokens.

    Special tokens that appear in the text are encoded as their ids. Only plain byte-level BPE files are accepted.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        _validate_definition(json.loads(self._definition))

    def encode(self, docs: DataFrame, *, with_decoded: bool = False) -> DataFrame:
        """Add a ``token_ids`` column that encodes the full ``text``. A null or empty text yields no tokens.

        ``with_decoded`` also adds ``decoded``, as :meth:`decode` would, in the same UDF call. Existing columns with
        these names are replaced. Rows are encoded independently, so duplicates and empty input need no special handling.
        """
        if not with_decoded:
            return docs.withColumn(
                "token_ids", apply_model(docs.sparkSession, self, _encode, "array<int>")
            )
        round_trip_col = apply_model(
            docs.sparkSession,
            self,
            _round_trip,
            "struct<ids: array<int>, decoded: string>",
        )
        output_cols = {
            "decoded": col("token_ids.decoded"),
            "token_ids": col("token_ids.ids"),
        }
        return docs.withColumn("token_ids", round_trip_col).withColumns(output_cols)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. Unknown ids are skipped, and null yields an empty string."""
        prepare_workers(encoded_df.sparkSession)
        broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(self)

        def decode(ids: pa.Array) -> pa.Array:
            return broadcast_tokenizer.value.codec.decode(ids)

        return encoded_df.withColumn(
            "decoded", arrow_udf(decode, "string")("token_ids")
        )

    @cached_property
    def codec(self) -> Codec:
        """The codec for the current process, built on first use."""
        return Codec(json.loads(self._definition))


class Codec:
    """Encodes and decodes Arrow arrays using a parsed tokenizer ``definition``."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = BpeMerges(
            model["vocab"], merge_pairs, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Pre-tokenize with the library, using an empty model, so that its own Unicode tables define what a letter is.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(definition | empty_model))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        self._decodes_bytes = definition["decoder"] is not None
        to_bytes = _decode_byte_level_token if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, piece_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids_per_piece = to_list_array(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
        ).take(dict_encoded.indices)
        return to_list_array(
            ids_per_piece.values, ids_per_piece.offsets.to_numpy()[piece_offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        values, offsets = flatten_list_array(ids)
        in_range = (values >= 0) & (values < len(self._spellings))
        tokens = self._spellings.take(
            pa.array(np.where(in_range, values, 0).astype(np.int32), mask=~in_range)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        if self._decodes_bytes:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece as packed 32-bit integers, using the cache where possible."""
        if len(self._recent) > _REMEMBERED_PIECES:
            self._recent, self._older = {}, self._recent
        packed = list(map(self._recent.get, pieces))
        cache_misses = {
            pieces[position]: position
            for position, ids in enumerate(packed)
            if ids is None
        }
        encoded = self._encode_pieces(
            [piece for piece in cache_misses if piece not in self._older]
        )
        for piece, position in cache_misses.items():
            packed[position] = (
                encoded[piece] if piece in encoded else self._older.pop(piece)
            )
            if len(piece) <= _MAX_CACHED_BYTES:
                self._recent[piece] = packed[position]
        return packed

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        parts_by_piece = {
            piece: self._parts(piece.decode(errors="replace")) for piece in pieces
        }
        words = {
            part
            for parts in parts_by_piece.values()
            for part in parts
            if isinstance(part, str)
        }
        ids_by_part = self._merges.encode_words(words) | {
            token_id: [token_id] for token_id in self._special_ids.values()
        }
        packed = {
            part: array("i", token_ids).tobytes()
            for part, token_ids in ids_by_part.items()
        }
        return {
            piece: b"".join([packed[part] for part in parts])
            for piece, parts in parts_by_piece.items()
        }

    def _parts(self, piece: str) -> list[str | int]:
        """Pre-tokenize ``piece`` into words in the vocabulary's alphabet, interleaved with special token ids."""
        parts: list[str | int] = []
        for position, text in enumerate(self._special.split(piece)):
            if position % 2:
                parts.append(self._special_ids[text])
            else:
                parts += [word for word, _ in self._split(self._normalize(text))]
        return parts


def _encode(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.Array:
    return tokenizer.codec.encode(texts)


def _round_trip(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.Array:
    ids = tokenizer.codec.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, tokenizer.codec.decode(ids)], ["ids", "decoded"]
    )


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` where whitespace begins and where sentence punctuation follows a letter or digit.

    Return the pieces and each text's offsets into them. The split points are always word boundaries and normalisation
    never combines characters across them, so the pieces can be encoded independently.
    """
    text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b"".join(text_bytes)
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, text_bytes), np.int64, len(text_bytes))
    )
    split_flags = np.frombuffer(data.translate(_SPLIT_BEFORE), np.uint8).copy()
    for distance, table in enumerate([_SPLIT_AFTER, _SPLIT_TWO_AFTER], start=1):
        split_flags[distance:] &= np.frombuffer(data.translate(table), np.uint8)[
            :-distance
        ]
    is_split_point = np.append(split_flags > 0, True)
    is_split_point[text_offsets] = True
    split_points = np.flatnonzero(is_split_point)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(split_points) - 1,
        [None, pa.py_buffer(split_points), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(split_points, text_offsets)


def _build_symbol_to_byte() -> dict[str, int]:
    """Map each symbol of a byte-level vocabulary to the byte it represents. Printable bytes represent themselves."""
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    non_printable = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {
        chr(256 + n): value for n, value in enumerate(non_printable)
    }


_SYMBOL_TO_BYTE = _build_symbol_to_byte()


def _decode_byte_level_token(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if _SYMBOL_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_definition(definition: dict) -> None:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return [] if step is None else step.get(sequence_key, [step])

    model = definition["model"]
    special_tokens = definition["added_tokens"]
    *splits, byte_level = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    special_pieces, _ = _split_into_pieces(
        pa.array([token["content"] for token in special_tokens], pa.string())
    )
    is_supported = {
        "model": model.get("type", "BPE") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in get_steps("normalizer", "normalizers")
        ),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if byte_level.get("use_regex", True) else [word_split]),
        "decoder": [step["type"] for step in get_steps("decoder", "decoders")]
        in ([], ["ByteLevel"]),
        "added_tokens": len(special_pieces) == len(special_tokens)
        and not any(
            token[flag]
            for token in special_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not (
            definition.get("normalizer")
            and any(token["normalized"] for token in special_tokens)
        ),
    }
    if unsupported := [
        name for name, supported in is_supported.items() if not supported
    ]:
        raise ConfigError(
            f"these parts of the tokenizer are not supported: {', '.join(unsupported)}"
        )
