"""Vectorized tokenization of a text column into hashed words, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    mix64,
    concat_ranges,
    find_run_offsets,
)

WHITE_SPACE = " \t\n\v\f\r"
# Bytes of text a task processes at a time. The intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 2 << 20

_SPACE = ord(" ")
# Masks that select the low 0 to 8 bytes of a 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
PUNCTUATION_TRANSLATION = _build_translation_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text ``i`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``.

    Each word has a 64-bit hash, a length in bytes and a head (its first eight bytes packed into an integer).
    """

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A text shorter than ``width`` words produces a single shingle. A text with no words produces none.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        starts = self.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
        total = len(self.hashes) + (width - 1) * len(word_counts)
        padded = np.zeros(total + width, np.uint64)
        padded[concat_ranges(starts, word_counts)] = self.hashes
        hashes = hash_rows(
            (padded[offset : offset + total] for offset in range(width)), total
        )
        return hashes[concat_ranges(starts, shingle_counts)], lengths_to_offsets(
            shingle_counts
        )


def to_normalized_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated UTF-8 buffer and text offsets, with a space before each text and eight after the last."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 7]).translate(translation_table)
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )


def split_words(
    texts: pa.Array, translation_table: bytes = WHITE_SPACE_TRANSLATION
) -> Words:
    """Tokenize ``texts`` into words, lowercasing A-Z. A null text produces no words."""
    data, text_offsets = to_normalized_bytes(texts, translation_table)
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    heads = uint64_windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        block_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, block_counts)
        offsets = concat_ranges(1, block_counts) << 3
        blocks = (
            uint64_windows[starts[word_indices] + offsets]
            & BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(block_counts)[:-1],
        )
    return Words(mix64(hashes), lengths, heads, np.searchsorted(starts, text_offsets))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``max_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
        ):
            yield batch.slice(start, end - start)
