"""Shuffle large numbers of small records as a few compressed rows.

One Spark row per signature or word window would be several times the size of the corpus. Instead,
the records that a task sends to the same bucket are serialized into a single payload row (the
`parcel` column). With more buckets than `fan_out`, records are routed through groups of buckets in
a multi-stage shuffle, so payloads stay large regardless of corpus size.
"""

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.words import (
    to_flat_bytes,
    from_flat_bytes,
    splitmix64,
    counts_to_offsets,
    run_starts,
)

FAN_OUT = 1024
PAYLOAD_SCHEMA = "address long, parcel binary, onward boolean"
# Per-column header, stored before the byte planes: minimum value, byte width and ascending flag.
COLUMN_HEADER_FORMAT = "<qB?"
COLUMN_HEADER_BYTES = struct.calcsize(COLUMN_HEADER_FORMAT)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Route:
    """Shuffles records with schema `layout` (non-null integer and binary columns) into buckets."""

    layout: pa.Schema
    n_buckets: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized(
        cls, record_schema: pa.Schema, n_bytes: int, bucket_bytes: int
    ) -> "Route":
        return cls(record_schema, max(1, math.ceil(n_bytes / bucket_bytes)), FAN_OUT)

    @property
    def widths(self) -> list[int]:
        """The number of buckets per payload in each shuffle stage. The last is always 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.n_buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % np.uint64(self.n_buckets)).view(np.int64)

    def send(
        self, columns: list, buckets: np.ndarray, sender: int, onward: bool = False
    ) -> pa.RecordBatch:
        """Serialize the records into rows of `PAYLOAD_SCHEMA`.

        `sender` salts the shuffle key to spread payloads over intermediate tasks, and must be
        stable across task retries. `onward` payloads first pass through another route's `deliver`
        without being deserialized.
        """
        records = pa.record_batch(columns, schema=self.layout)
        bucketed = records.append_column("bucket", pa.array(buckets, pa.int64()))
        return self._wrap(bucketed, self.widths[0], sender, onward)

    def deliver(
        self,
        payloads_df: DataFrame,
        bucket_fn: Callable[[Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle the payloads and call `bucket_fn` on each bucket's records, in any order."""
        for width in self.widths[1:]:
            payloads_df = self._forward(payloads_df, width)

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            passthrough = []
            yield from bucket_fn(self._opened(batches, passthrough))
            for batch in passthrough:
                yield batch.set_column(2, "onward", pc.invert(batch["onward"]))

        return payloads_df.groupBy("address").applyInArrow(process_bucket, schema)

    def _forward(self, payloads_df: DataFrame, width: int) -> DataFrame:
        def split_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            passthrough = []
            if records := list(self._opened(batches, passthrough)):
                yield self._wrap(
                    pa.concat_batches(records), width, key[0].as_py(), False
                )
            yield from passthrough

        return payloads_df.groupBy("address").applyInArrow(split_group, PAYLOAD_SCHEMA)

    def _wrap(
        self, records: pa.RecordBatch, width: int, sender: int, onward: bool
    ) -> pa.RecordBatch:
        groups = records["bucket"].to_numpy() // width
        order = np.argsort((groups % self.fan_out).astype(np.uint16), kind="stable")
        starts = run_starts(groups[order])
        base_bucket = groups[order[starts]] * width
        salt = (
            splitmix64(base_bucket + splitmix64(np.array([sender])).view(np.int64)) >> 1
        ).view(np.int64)
        return pa.record_batch(
            {
                "address": base_bucket
                + salt % np.minimum(width, self.n_buckets - base_bucket),
                "parcel": pa.array(
                    serialize_records(records.take(order), starts.tolist()), pa.binary()
                ),
                "onward": np.full(len(starts), onward),
            }
        )

    def _opened(self, batches: Batches, passthrough: list[pa.RecordBatch]) -> Batches:
        schema = self.layout.append(pa.field("bucket", pa.int64()))
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            if batch["onward"].true_count:
                passthrough.append(batch.filter(batch["onward"]))
            for payload in batch["parcel"].filter(pc.invert(batch["onward"])):
                yield deserialize_records(
                    codec.decompressobj().decompress(payload.as_py()), schema
                )


def serialize_records(records: pa.RecordBatch, starts: list[int]) -> list[bytes]:
    """Split `records` at `starts` and serialize each slice as a compressed columnar payload."""
    columns = [
        to_flat_bytes(column) if column.type == pa.large_binary() else column.to_numpy()
        for column in records.columns
    ]
    codec = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in zip(starts, [*starts[1:], len(records)]):
        headers, planes = [struct.pack("<q", end - start)], []
        for column in columns:
            if isinstance(column, tuple):
                data, offsets = column
                values = np.diff(offsets[start : end + 1])
                content = [data[offsets[start] : offsets[end]]]
            else:
                values = column[start:end].astype(np.int64)
                content = []
            header, value_planes = _encode_byte_planes(values)
            headers.append(header)
            planes += [*value_planes, *content]
        stream = codec.compressobj()
        # Flush a block per byte plane so that each plane gets its own entropy code.
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in (b"".join(headers), *planes)
        ]
        payloads.append(b"".join([*blocks, stream.flush()]))
    return payloads


def _encode_byte_planes(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return a header and byte planes: delta-encoded if ascending, otherwise frame-of-reference."""
    ascending = bool((values[1:] >= values[:-1]).all())
    base = values.min()
    residuals = values - base
    if ascending:
        residuals[1:] = values[1:] - values[:-1]
    width = (int(residuals.view(np.uint64).max()).bit_length() + 7) // 8
    planes = residuals.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
    return struct.pack(
        COLUMN_HEADER_FORMAT, base, width, ascending
    ), np.ascontiguousarray(planes)


def deserialize_records(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize one decompressed payload into a record batch."""
    (count,) = struct.unpack_from("<q", payload)
    data = np.frombuffer(payload, np.uint8)
    pos = 8 + len(schema) * COLUMN_HEADER_BYTES
    columns = []
    for index, data_type in enumerate(schema.types):
        base, width, ascending = struct.unpack_from(
            COLUMN_HEADER_FORMAT, payload, 8 + index * COLUMN_HEADER_BYTES
        )
        value_bytes = np.zeros((count, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = data[pos : pos + count]
            pos += count
        residuals = value_bytes.view("<i8").ravel()
        values = (residuals.cumsum() if ascending else residuals) + base
        if data_type == pa.large_binary():
            offsets = counts_to_offsets(values)
            columns.append(from_flat_bytes(data[pos : pos + offsets[-1]], offsets))
            pos += offsets[-1]
        else:
            typed = values.astype(data_type.to_pandas_dtype(), copy=False)
            columns.append(
                pa.Array.from_buffers(data_type, count, [None, pa.py_buffer(typed)])
            )
    return pa.RecordBatch.from_arrays(columns, schema=schema)
