"""Vectorized text processing on flat NumPy and Arrow arrays, avoiding per-word Python loops in Spark tasks.

A *ragged* array is a flat array with row offsets in ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesloom.llm.columns import sanitize_text

# Cap chunk and batch sizes: a task's intermediate arrays are tens of times larger than the text it has in memory.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Smallest code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class RaggedArray(NamedTuple):
    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``addends``, which must align with ``values``."""
        prefix_sums = np.cumsum(addends)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )

    def to_lists(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer((self.bounds * self.values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def from_lists(lists: pa.Array) -> RaggedArray:
    return RaggedArray(
        lists.flatten().to_numpy(), sizes_to_bounds(lists.value_lengths().to_numpy())
    )


def from_matrix(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(texts: pa.Array) -> RaggedArray:
    """Convert an Arrow string or binary array to a ragged byte array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on their order."""
    combined = np.ones(1, np.uint64)
    for hashes in hash_arrays:
        combined = combined * GOLDEN_RATIO_64 + hashes
    return mix64(combined)


def classify_bytes(data: np.ndarray, lookup: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(lookup), np.uint8)


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8, calling ``classify`` once per distinct character."""
    classes = classify_bytes(
        data, bytes(classify(chr(code)) for code in range(0x80)).ljust(256, b"\0")
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    unique_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint8)
    lookup[unique_codes] = [classify(chr(code)) for code in unique_codes]
    classes[non_ascii] = np.repeat(
        lookup[code_points],
        np.searchsorted(UTF8_LENGTH_THRESHOLDS, code_points, "right") + 1,
    )
    return classes


def hash_words(texts: RaggedArray, classes: np.ndarray) -> RaggedArray:
    """Compute a 64-bit hash per word. A word is a maximal run of bytes of one class; class 0 marks delimiters."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(classes[bounds[:-1]])
    starts = bounds[word_idx]
    return RaggedArray(
        _hash_spans(texts.values, starts, bounds[word_idx + 1] - starts),
        np.searchsorted(starts, texts.bounds),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_spans] - 1) // 8
    block_offsets = RaggedArray(
        8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks),
        sizes_to_bounds(extra_blocks),
    )
    span_idx = long_spans[block_offsets.owners]
    hashes[long_spans] += block_offsets.sums(
        hash_blocks(
            starts[span_idx] + block_offsets.values,
            sizes[span_idx] - block_offsets.values,
        )
    )
    return hashes


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``CHUNK_ROWS`` rows and ``max_bytes`` bytes in ``column``.

    An oversized row is yielded as its own chunk, without truncation.
    """
    for batch in batches:
        bounds = sizes_to_bounds(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            n_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text data while limiting off-heap memory use.

    Batches are copied several times during transfer to Python, so the session's batch size limit is set to
    ``BATCH_BYTES`` unless already configured. Python workers are reused across tasks, so each task releases unused
    memory from the Arrow pool when it finishes.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace a non-null string or binary column with the columns ``func`` returns, declared in ``output_ddl``."""
    fields = StructType.fromDDL(output_ddl).fields
    types = [to_arrow_type(field.dataType) for field in fields]
    schema = StructType([*df.drop(column).schema, *fields])
    names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column, chunk_bytes):
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk[column]), types, strict=True)
            ]
            yield pa.record_batch(
                [*chunk.drop_columns(column).columns, *new_columns], names
            )

    return map_batches(df, transform_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the columns ``func`` computes from ``text``. Null text is treated as empty."""
    return map_column(
        docs.select("doc_id", sanitize_text().alias("text")),
        "text",
        func,
        output_ddl,
        chunk_bytes,
    )
