"""Shuffle billions of small records by packing them into a few compressed rows.

One Spark row per word would be several times the size of the text itself. Instead, each task packs all its records for
a shard into one compressed payload (the ``parcel`` column), and Spark groups the payloads by shard. All record columns
are 64-bit numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cupel.llm.arrays import find_run_offsets
from cupel.operators.skew import get_shuffle_partitions

# ``settled`` marks a resolved payload: it is meant for a later stage, and the current stage passes it through.
PAYLOAD_SCHEMA = "shard long, settled boolean, parcel binary"
# All records of a shard are processed together, so they must fit in one task's memory.
RECORDS_PER_SHARD = 1 << 19
# Shards smaller than this are not worth the overhead of a separate task.
MIN_SHARD_RECORDS = 1 << 14
# A higher fan-out would split a shard's worth of records into payloads too small to be efficient.
MAX_FAN_OUT = 2_048

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "settled": pa.bool_(), "parcel": pa.binary()}
)
# With at least this many records, each byte plane of each column is worth its own entropy coding table.
_LARGE_PAYLOAD_RECORDS = 512
# The savings come from entropy coding, so match finding is kept to a minimum.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "window_log": 17,
    "hash_log": 6,
    "min_match": 7,
}


def compute_shard_count(spark: SparkSession, records: int) -> int:
    """Return a shard count for this many ``records`` that fits each shard in memory and keeps all tasks busy."""
    return max(
        min(get_shuffle_partitions(spark), 1 + records // MIN_SHARD_RECORDS),
        math.ceil(records / RECORDS_PER_SHARD),
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle of records to their shards, with one hop per entry in ``strides``. The last stride is 1.

    With very many shards, a task would have only a record or two for each. Records are therefore first shuffled to the
    right range of ``stride`` shards, where the output of many tasks is combined and forwarded. This keeps payload sizes
    stable at any scale: two shuffles handle two trillion records.
    """

    strides: tuple[int, ...]

    @classmethod
    def to(cls, shards: int) -> ShuffleRoute:
        """Build the route with the fewest hops for the given number of ``shards``."""
        num_hops = next(hops for hops in range(1, 64) if MAX_FAN_OUT**hops >= shards)
        return cls(
            tuple(
                math.ceil(shards ** (1 / num_hops)) ** hop
                for hop in reversed(range(num_hops))
            )
        )

    def send(
        self,
        shards: np.ndarray,
        columns: Sequence[np.ndarray],
        *,
        settled: bool = False,
    ) -> pa.RecordBatch:
        """Pack the records in ``columns`` into payloads for the first hop. Routing is stable across task retries."""
        return _pack_for_hop(
            self.strides[0], TaskContext.get().partitionId(), shards, columns, settled
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Relay ``payloads`` through the intermediate hops. The caller does the last hop by grouping on ``shard``."""
        for stride in self.strides[1:]:
            payloads = payloads.groupBy("shard", "settled").applyInArrow(
                _make_relay(stride), PAYLOAD_SCHEMA
            )
        return payloads


def pack(
    shards: np.ndarray, columns: Sequence[np.ndarray], *, settled: bool = False
) -> pa.RecordBatch:
    """Pack the records in ``columns`` into one payload per destination shard, preserving record order.

    Small values compress best. The first column is delta-encoded, so it compresses best when its deltas are small.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    offsets = find_run_offsets(shards)
    payloads = _encode_payloads(
        [values.view(np.uint64).take(order) for values in columns], offsets
    )
    return pa.record_batch(
        [shards[offsets[:-1]], [settled] * len(payloads), payloads], _ARROW_SCHEMA
    )


def pack_one(columns: Sequence[np.ndarray]) -> bytes:
    """Pack all records in ``columns`` into a single payload."""
    return _encode_payloads(
        [values.view(np.uint64) for values in columns], np.array([0, len(columns[0])])
    )[0]


def unpack(payloads: pa.Array | pa.ChunkedArray, num_columns: int) -> list[np.ndarray]:
    """Decode all records in ``payloads`` into ``num_columns`` unsigned integer arrays."""
    decompressor = zstandard.ZstdDecompressor()
    buffers = [decompressor.decompress(payload) for payload in payloads.to_pylist()]
    headers = [
        np.frombuffer(buffer, np.int64, 2 + 2 * num_columns)[1:].tolist()
        for buffer in buffers
    ]
    columns = np.zeros((num_columns, sum(header[0] for header in headers)), np.uint64)
    start = 0
    for buffer, (count, *layout) in zip(buffers, headers):
        offset = 8 * (2 + 2 * num_columns)
        for values, byte_width, num_overflows in zip(
            columns[:, start : start + count], layout[0::2], layout[1::2]
        ):
            as_bytes = values.view(np.uint8)
            for plane in range(byte_width):
                as_bytes[plane::8] = np.frombuffer(
                    buffer, np.uint8, count, offset + plane * count
                )
            offset += byte_width * count
            if num_overflows:
                values[values == (1 << 8 * byte_width) - 1] = np.frombuffer(
                    buffer, np.uint64, num_overflows, offset
                )
                offset += 8 * num_overflows
        zigzag = columns[0, start : start + count]
        np.cumsum((zigzag >> 1) ^ -(zigzag & 1), out=zigzag)
        start += count
    return list(columns)


def batches_to_table(*batches: pa.RecordBatch) -> pa.Table:
    """Combine payload batches into one table."""
    return pa.Table.from_batches(batches, _ARROW_SCHEMA)


def split_by_resolved(payloads: pa.Table) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
    """Split ``payloads`` into ``(unresolved, resolved)`` by the ``settled`` flag."""
    is_resolved = payloads["settled"].to_numpy(zero_copy_only=False).astype(bool)
    return payloads["parcel"].filter(~is_resolved), payloads["parcel"].filter(
        is_resolved
    )


def _pack_for_hop(
    stride: int,
    sender_id: int,
    shards: np.ndarray,
    columns: Sequence[np.ndarray],
    settled: bool,
) -> pa.RecordBatch:
    hop_shards = shards - shards % stride + sender_id % stride if stride > 1 else shards
    return pack(
        hop_shards, [*columns, shards] if stride > 1 else columns, settled=settled
    )


def _make_relay(stride: int) -> Callable[[pa.Table], pa.Table]:
    def relay(payloads: pa.Table) -> pa.Table:
        current_shard, settled, first_payload = (
            values[0].as_py() for values in payloads.select(_ARROW_SCHEMA.names)
        )
        num_columns = np.frombuffer(
            zstandard.ZstdDecompressor().stream_reader(first_payload).read(8), np.int64
        ).item()
        *columns, shards = unpack(payloads["parcel"], num_columns)
        return batches_to_table(
            _pack_for_hop(
                stride, current_shard, shards.view(np.int64), columns, settled
            )
        )

    return relay


def _encode_payloads(columns: list[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Encode each range of records delimited by ``offsets`` as one compressed payload.

    The header holds the column and record counts, then a byte width and overflow count per column. The columns follow,
    as split by ``_split_byte_planes``. The first column is stored as zigzag-encoded deltas (sign in the lowest bit).
    """
    deltas = np.diff(columns[0], prepend=np.uint64(0))
    deltas[offsets[:-1][: len(deltas)]] = columns[0][offsets[:-1][: len(deltas)]]
    zigzag = (deltas << 1) ^ (deltas.view(np.int64) >> 63).view(np.uint64)
    encoded_columns = [
        _split_byte_planes(values, offsets) for values in (zigzag, *columns[1:])
    ]
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    )
    payloads = []
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        header, blocks = [len(columns), end - start], []
        for planes, overflow_bytes, overflow_offsets in encoded_columns:
            header += [len(planes), overflow_offsets[i + 1] - overflow_offsets[i]]
            blocks += [plane[start:end] for plane in planes]
            blocks.append(
                overflow_bytes[8 * overflow_offsets[i] : 8 * overflow_offsets[i + 1]]
            )
        blocks.insert(0, np.array(header).tobytes())
        if end - start < _LARGE_PAYLOAD_RECORDS:
            payloads.append(compressor.compress(b"".join(blocks)))
        else:
            stream = compressor.compressobj(sum(map(len, blocks)))
            flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
            compressed_blocks = [
                stream.compress(block) + stream.flush(flush_mode)
                for block in blocks
                if block
            ]
            payloads.append(b"".join([*compressed_blocks, stream.flush()]))
    return payloads


def _split_byte_planes(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[list[memoryview], memoryview, list[int]]:
    """Return the low byte planes of ``values``, the few values that overflow them, and their per-payload offsets."""
    sample = values[:: 1 + len(values) // 1024]
    byte_width = min(
        range(1, 9),
        key=lambda width: width * len(sample)
        + 48 * np.count_nonzero(sample >> 8 * width),
    )
    byte_width = (
        3
        if byte_width == 8 and 2 * np.count_nonzero(sample >> 24) < len(sample)
        else byte_width
    )
    sentinel = np.uint64((1 << 8 * byte_width) - 1)
    overflow_indices = np.flatnonzero(values >= sentinel)
    as_bytes = np.minimum(values, sentinel).view(np.uint8)
    planes = [as_bytes[plane::8].copy().data for plane in range(byte_width)]
    return (
        planes,
        values[overflow_indices].view(np.uint8).data,
        np.searchsorted(overflow_indices, offsets).tolist(),
    )
