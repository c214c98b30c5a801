import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from salesloom.llm import queries
from salesloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key


def assert_balanced_and_gapless(rows, n_shards, tolerance=0.001):
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    mean_size = sizes.total() / n_shards
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    allowed_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    assert (
        max(abs(sizes[shard] - mean_size) for shard in range(n_shards))
        <= allowed_deviation
    )


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_shards_are_balanced_with_skewed_texts(shards):
    rng = Random(shards)
    texts = [random_text(rng, rng.randint(1, 20)) for _ in range(6000)] + [
        random_text(rng, 15)
    ] * 3000
    sharded_df = assign_shards(make_documents(texts), shards)
    assert_balanced_and_gapless(sharded_df.collect(), shards)
    assert collect_by_key(sharded_df, "doc_id", "text") == dict(enumerate(texts))
    assert not uses_python_udf(sharded_df)


def test_assignment_matches_global_sort_with_prefix_sums():
    rng = Random(1)
    sharded_df = assign_shards(
        make_documents([random_text(rng, rng.randint(2, 30)) for _ in range(20_000)]),
        24,
        tolerance=0,
    )
    rows = sorted(
        sharded_df.selectExpr("*", "xxhash64(text) AS digest").collect(),
        key=lambda row: row.digest % 2**64,
    )
    offsets = [0, *accumulate(len(row.text.encode()) + 8 for row in rows)]
    bounds = [
        min(
            range(len(offsets)),
            key=lambda n: abs(24 * offsets[n] - shard * offsets[-1]),
        )
        for shard in range(25)
    ]
    expected = [
        (shard, slot)
        for shard in range(24)
        for slot in range(bounds[shard + 1] - bounds[shard])
    ]
    assert [(row.shard, row.slot) for row in rows] == expected


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning():
    rng = Random(0)
    docs_df = make_documents(
        [random_text(rng, 5) for _ in range(500)] * 4 + [random_text(rng, 50)]
    )
    sharded_df = assign_shards(docs_df, 24)
    assert len(collect_multiset(sharded_df, "text", "shard")) == 501
    assert collect_multiset(sharded_df) == collect_multiset(
        assign_shards(docs_df.repartition(11), 24)
    )


def test_handles_edge_case_rows(tmp_path):
    docs_df = with_conflicting_columns(
        make_documents(
            [None, "", "é", "é", "é", "x" * 2_000_000], [0, None, 1, 1, 2, 3]
        )
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 24)
    assert_balanced_and_gapless(written_df.collect(), 24)
    assert collect_multiset(written_df, "doc_id", "size") == Counter(
        [(0, 8), (None, 8), (1, 10), (1, 10), (2, 10), (3, 2_000_008)]
    )
    assert set(collect_multiset(written_df, "key", "cell")) == {("theirs", "theirs")}
    assert assign_shards(make_documents([]), 24).isEmpty()


def test_sample_corpus_shards_are_balanced_and_preserve_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sharded_df = queries.byte_balanced_shards(spark, data_dir)
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    assert_balanced_and_gapless(sharded_df.collect(), queries.SHARDS)
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert collect_by_key(sharded_df, "doc_id", "size", "text_crc32") == expected
