"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Texts are tokenized and split in the task that reads them. Only each piece's id and length are then hash-partitioned
into bounded-size *pools*, which avoids skew from any source, length or group of duplicates. Each pool is packed by the
local search in ``bins``, which concentrates free space in a few sequences. The least-filled sequences from all pools,
holding at most an eighth of the pieces, are repartitioned and repacked until one pool remains, so unused capacity does
not accumulate across pools.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import RaggedArray, sizes_to_bounds, map_texts, concat_ranges
from salesloom.llm.bins import Bin, best_fit_decreasing, improve_packing
from salesloom.llm.bpe import CHUNK_BYTES, ByteBpe
from salesloom.llm.columns import unique_column_name
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

CAPACITY = 4096
POOL_PIECES = 50_000
REPACK_FRACTION = 1 / 8


def tokenize_and_split(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length`` and its packed
    ``token_ids``. A null or empty text yields one piece containing only ``end_id``, and long texts are not truncated.
    Duplicate rows and rows with a null id are processed too. Other columns are not read, and empty input returns no
    rows.
    """

    def split_into_pieces(texts: pa.Array) -> list:
        encoded = tokenizer.encode(texts)
        token_ids = RaggedArray(
            np.insert(encoded.values, encoded.bounds[1:], end_id),
            sizes_to_bounds(encoded.sizes + 1),
        )
        piece_counts = -(-token_ids.sizes // capacity)
        piece_indices = RaggedArray(
            concat_ranges(np.zeros_like(piece_counts), piece_counts),
            sizes_to_bounds(piece_counts),
        )
        starts = piece_indices.values * capacity
        piece_tokens = RaggedArray(
            token_ids.values,
            np.append(
                token_ids.bounds[piece_indices.owners] + starts, token_ids.bounds[-1]
            ),
        )
        fields = [
            piece_indices.values.astype(np.int32),
            starts,
            piece_tokens.sizes,
            piece_tokens.to_binary(),
        ]
        pieces = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "token_ids"]
        )
        return [pa.ListArray.from_arrays(piece_indices.bounds, pieces)]

    schema = (
        "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
    )
    return map_texts(docs, split_into_pieces, schema, CHUNK_BYTES).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0, longest piece first, with ties in input order. The result is
    deterministic for the same input files. Every row, including duplicates, is assigned once. Existing ``sequence_id``
    and ``offset`` columns are replaced and all others are preserved. Both new columns are null if the length is null
    or outside 1 to ``capacity``.
    """
    id_col = unique_column_name(pieces, "piece_no")
    indexed_pieces = pieces.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    valid_pieces = indexed_pieces.filter(F.col("length").between(1, capacity))
    pending = project(
        valid_pieces,
        piece_no=id_col,
        length=F.col("length").cast("long"),
        sequence_id=id_col,
    )
    finalized = []
    while (n_pools := math.ceil(pending.count() / pool_pieces)) > 1:
        packed = _pack_pools(pending, n_pools, capacity)
        finalized.append(packed.filter("NOT reopened"))
        pending = packed.filter("reopened")
    assignments = reduce(DataFrame.union, finalized, _pack_pools(pending, 1, capacity))
    assignments = project(assignments, "sequence_id", "offset", **{id_col: "piece_no"})
    return indexed_pieces.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``n_tokens`` and the packed, unpadded ``token_ids``.

    ``doc_ids`` and ``offsets`` mark where each document starts, for attention masks. Empty input returns no rows.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return project(
        summarize(packed, ["sequence_id"], n_tokens=F.sum("length"), pieces=pieces),
        "sequence_id",
        "n_tokens",
        token_ids=F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ),
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def _pack_pools(pending: DataFrame, n_pools: int, capacity: int) -> DataFrame:
    """Hash-partition pieces into pools by ``sequence_id`` and repack each pool."""
    pool_id = F.pmod(F.xxhash64("sequence_id", F.lit(n_pools)), F.lit(n_pools))
    grouped = (
        project(pending, "piece_no", "length", "sequence_id", pool=pool_id)
        .repartition(n_pools, "pool")
        .groupBy("pool")
    )
    schema = (
        "piece_no long, length long, sequence_id long, offset long, reopened boolean"
    )
    return materialize(
        grouped.applyInArrow(lambda pieces: _pack_pool(pieces, capacity), schema),
        "packed",
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack a pool by local search, starting from best-fit decreasing or the existing packing if it uses fewer bins."""
    pool = pool.sort_by([("length", "ascending"), ("piece_no", "ascending")])
    lengths = pool["length"].to_pylist()
    lengths_by_sequence = defaultdict(list)
    for sequence_id, length in zip(
        pool["sequence_id"].to_pylist(), lengths, strict=True
    ):
        lengths_by_sequence[sequence_id].append(length)
    initial_bins = min(
        best_fit_decreasing(lengths, capacity),
        [
            Bin(capacity, piece_lengths)
            for piece_lengths in lengths_by_sequence.values()
        ],
        key=len,
    )
    bins = sorted(improve_packing(initial_bins, capacity), key=lambda bin_: -bin_.room)

    slots = RaggedArray(
        np.array(
            [length for bin_ in bins for length in sorted(bin_.lengths, reverse=True)]
        ),
        sizes_to_bounds([len(bin_.lengths) for bin_ in bins]),
    )
    piece_no = np.empty(len(pool), np.int64)
    piece_no[np.argsort(slots.values, kind="stable")] = pool["piece_no"].to_numpy()
    first_slot = slots.bounds[slots.owners]
    token_offsets = sizes_to_bounds(slots.values)
    should_repack = (slots.sums(slots.values) < capacity) & (
        slots.bounds[1:] <= len(pool) * REPACK_FRACTION
    )
    return pa.table(
        {
            "piece_no": piece_no,
            "length": slots.values,
            # Use the first piece's id as the sequence id, since it is unique across pools.
            "sequence_id": piece_no[first_slot],
            "offset": token_offsets[:-1] - token_offsets[first_slot],
            "reopened": should_repack[slots.owners],
        }
    )
