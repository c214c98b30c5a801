"""The benchmark index that the leak search uses to look up document windows.

The search matches *targets*: each full item, plus a prefix and a suffix covering a configured fraction of it. Targets
are split into *passages*, which are indexed by length under ``cgk`` hash keys.

Items are hash-partitioned into *blocks* of about ``BLOCK_WORDS`` words. Each block is built by a task, and its arrays
are stored as table rows in the shared folder, where the search tasks read them. The driver collects only the total
word count and the passage lengths.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import sizes_to_bounds, combine_hashes, map_column
from salesloom.llm.cgk import WalkHashes, hashes_for_recall
from salesloom.llm.columns import sanitize_text
from salesloom.llm.words import normal_words
from salesloom.operators.keyed import project
from salesloom.sources.files import Folder
from salesloom.sources.scratch import materialize, scratch_folder
from salesloom.sources.task_files import resolve_filesystem

# Caps the window size without affecting results: if a full target is within the edit rate, so is one of its passages.
PASSAGE_WORDS = 64
# An index takes about 100 bytes per word with the default settings.
BLOCK_WORDS = 1_000_000
# Passage arrays are stored under their passage size; target arrays use this sentinel size.
TARGETS_SIZE = 0

_tuned_hashes = cache(hashes_for_recall)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection.

    A document is contaminated if it contains a full item, of any length, with at most ``edit_rate`` of its words
    substituted, inserted or deleted. Copies at that edit distance are detected with a probability of about ``recall``,
    closer copies more often and exact copies always. A copy of only the first or last ``partial_share`` of an item,
    such as a question without its answer, is reported separately as a partial leak. Set it to 1 to disable this.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    partial_share: float = 0.5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.25
            and 0 < self.recall < 1
            and 0 < self.partial_share <= 1
        ):
            raise ValueError(f"no index meets {self}")

    def edits(self, n_words: int) -> int:
        return int(n_words * self.edit_rate + 1e-9)


class Targets(NamedTuple):
    """A block's distinct targets, indexed by target id.

    ``sizes_with_pair`` maps each hashed bigram to a bitmask of the passage sizes in which it occurs.
    """

    words: np.ndarray
    word_bounds: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    sizes_with_pair: np.ndarray

    def words_of(self, target_id: int) -> np.ndarray:
        return self.words[self.word_bounds[target_id] : self.word_bounds[target_id + 1]]

    def items_of(self, target_id: int) -> list[tuple[int | None, bool]]:
        """Return ``(item_id, is_partial)`` for each item the target was derived from."""
        rows = self.items[
            self.item_bounds[target_id] : self.item_bounds[target_id + 1]
        ].tolist()
        return [
            (item_id if has_id else None, bool(is_partial))
            for item_id, has_id, is_partial in rows
        ]


class Passages(NamedTuple):
    """A block's distinct passages of one size, with sorted hash keys that each map to a passage."""

    words: np.ndarray
    places: np.ndarray
    place_bounds: np.ndarray
    least_variety: np.ndarray
    keys: np.ndarray
    passage_of_key: np.ndarray

    @property
    def size(self) -> int:
        return self.words.shape[1]

    def places_of(self, passage_id: int) -> list[list[int]]:
        """Return the target id and starting word offset of each occurrence of the passage."""
        return self.places[
            self.place_bounds[passage_id] : self.place_bounds[passage_id + 1]
        ].tolist()


class IndexBlock(NamedTuple):
    targets: Targets
    passages: list[Passages]


class BenchmarkIndex(NamedTuple):
    """The location of each stored block, and the hash tables for each passage size, shared by all blocks."""

    blocks: list[str]
    hashes: dict[int, WalkHashes]
    matching: MatchConfig


def index_benchmark(
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> BenchmarkIndex:
    """Build a reusable index of the items in ``benchmark`` (an integer ``item_id`` and a ``text``).

    Items with no words are skipped, duplicate rows are removed, and an empty table produces an index with no blocks.
    An item's targets stay in one block regardless of its length, and identical texts with different ids are
    distributed across blocks.
    """
    texts_df = project(
        benchmark, item_id=F.col("item_id").cast("long"), text=sanitize_text()
    )
    hashed_df = map_column(
        texts_df,
        "text",
        lambda texts: [normal_words(texts).to_binary()],
        "words binary",
    )
    n_words = F.expr("length(words) div 8")
    n_partial_words = F.col("share")
    deduped_df = hashed_df.filter(n_words > 0).distinct()
    items_df = materialize(
        deduped_df.withColumn("share", F.ceil(n_words * config.partial_share)),
        "benchmark-words",
    )

    size_exprs = [
        round_fn(n / F.ceil(n / PASSAGE_WORDS))
        for n in (n_words, n_partial_words)
        for round_fn in (F.floor, F.ceil)
    ]
    n_target_words = n_words + F.when(
        n_partial_words < n_words, 2 * n_partial_words
    ).otherwise(0)
    total_words, *size_sets = items_df.agg(
        F.sum(n_target_words), *map(F.collect_set, size_exprs)
    ).first()
    if not total_words:
        return BenchmarkIndex([], {}, config)
    hashes = {
        size: _tuned_hashes(size, config.edits(size), config.recall)
        for size in set(chain(*size_sets))
    }

    def build_serialized_block(table: pa.Table) -> pa.Table:
        block = _build_block(
            zip(
                *table.select(["item_id", "words", "share"]).to_pydict().values(),
                strict=True,
            ),
            hashes,
        )
        parts = {TARGETS_SIZE: block.targets} | {
            passages.size: passages for passages in block.passages
        }
        records = [
            {
                "block": table["block"][0].as_py(),
                "size": size,
                "name": name,
                "content": _serialize_array(array),
            }
            for size, part in parts.items()
            for name, array in part._asdict().items()
        ]
        return pa.Table.from_pylist(records)

    partitioned_df = items_df.withColumn(
        "block",
        F.pmod(
            F.xxhash64("item_id", "words"), F.lit(math.ceil(total_words / block_words))
        ),
    )
    blocks_df = partitioned_df.groupBy("block").applyInArrow(
        build_serialized_block, "block long, size long, name string, content binary"
    )
    folder = Folder(
        benchmark.sparkSession,
        f"{scratch_folder(benchmark.sparkSession, 'leak-index')}/blocks",
    )
    blocks_df.write.partitionBy("block").parquet(folder.path)
    return BenchmarkIndex(
        [f"{folder.address}/{name}" for name in folder.glob("block=*")], hashes, config
    )


def read_block(address: str) -> IndexBlock:
    """Load a stored index block from within a task."""
    filesystem, folder = resolve_filesystem(address)
    parts = defaultdict(dict)
    for file_info in filesystem.get_file_info(FileSelector(folder)):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as input_file:
                for row in (
                    pq.ParquetFile(input_file).read(use_threads=False).to_struct_array()
                ):
                    parts[row["size"].as_py()][row["name"].as_py()] = np.load(
                        io.BytesIO(row["content"].as_py())
                    )
    return IndexBlock(
        Targets(**parts.pop(TARGETS_SIZE)),
        [Passages(**arrays) for arrays in parts.values()],
    )


def count_distinct_words(windows: np.ndarray) -> np.ndarray:
    """Return the number of distinct words in each window."""
    return np.count_nonzero(np.diff(np.sort(windows)), axis=1) + 1


def pair_slots(words: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the hash table slot of each bigram. ``n_slots`` must be a power of two."""
    return (combine_hashes([words[..., :-1], words[..., 1:]]) & n_slots - 1).view(
        np.int64
    )


def _build_block(
    items: Iterable[tuple[int | None, bytes, int]], hashes: dict[int, WalkHashes]
) -> IndexBlock:
    items_by_target = defaultdict(set)
    for item_id, item_words, n_partial_words in items:
        for words in (
            item_words,
            item_words[: 8 * n_partial_words],
            item_words[-8 * n_partial_words :],
        ):
            items_by_target[words].add(
                (item_id or 0, item_id is not None, len(words) < len(item_words))
            )
    targets = [np.frombuffer(words, np.uint64) for words in items_by_target]

    postings_by_size = defaultdict(lambda: defaultdict(list))
    for target_id, words in enumerate(targets):
        offset = 0
        for passage in np.array_split(words, math.ceil(len(words) / PASSAGE_WORDS)):
            postings_by_size[len(passage)][passage.tobytes()].append(
                (target_id, offset)
            )
            offset += len(passage)
    passage_groups = [
        _index_passages(postings, hashes[size])
        for size, postings in postings_by_size.items()
    ]

    sizes_with_pair = np.zeros(
        1
        << max(
            16, sum(passages.words.size for passages in passage_groups).bit_length()
        ),
        np.uint64,
    )
    for passages in passage_groups:
        sizes_with_pair[pair_slots(passages.words, len(sizes_with_pair))] |= (
            1 << passages.size - 1
        )
    words_and_bounds = np.concatenate(targets), _group_bounds(targets)
    return IndexBlock(
        Targets(
            *words_and_bounds, *_stack_groups(items_by_target.values()), sizes_with_pair
        ),
        passage_groups,
    )


def _index_passages(postings: dict[bytes, list], hashes: WalkHashes) -> Passages:
    words = np.frombuffer(b"".join(postings), np.uint64).reshape(len(postings), -1)
    keys = hashes.keys(words).ravel()
    order = np.argsort(keys).astype(np.int32)
    return Passages(
        words,
        *_stack_groups(postings.values()),
        count_distinct_words(words).min(),
        keys[order],
        order // hashes.tables,
    )


def _stack_groups(
    groups: Collection[Collection[tuple]],
) -> tuple[np.ndarray, np.ndarray]:
    """Stack the tuples of all groups as rows of one array, and return it with the group offsets."""
    return np.array(list(chain.from_iterable(groups)), np.int64), _group_bounds(groups)


def _group_bounds(groups: Iterable[Collection]) -> np.ndarray:
    return sizes_to_bounds(np.fromiter(map(len, groups), np.int64))


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()
