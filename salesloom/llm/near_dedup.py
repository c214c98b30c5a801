"""Near-duplicate document clustering using b-bit MinHash LSH with exact Jaccard verification.

1. Compute a MinHash sketch of every text in one scan. Documents with identical shingle sets are deduplicated to one
   representative.
2. The document with the smallest id in an LSH bucket is its *hub*, and the union of a hub's buckets is its
   *neighbourhood*. Any two documents that share a band share a neighbourhood, but candidate pairs are never
   materialized: each member only stores a bitmask of its bands.
3. Partition neighbourhoods into bounded-size *tiles*, replicating the hub to each. Within a tile, members that share a
   band and are not yet connected are compared by signature, then by full shingle set. Each tile emits only a spanning
   forest.
4. If a multi-tile neighbourhood still contains several connected components, re-bucket its members by their rarest
   shingles (prefix filtering), pruning those that cannot match. Repeat steps 2 and 3 on the new buckets.
5. If a resulting neighbourhood is still oversized and split across components, compare the members outside its largest
   component with all other members, again in tiles.

Work therefore stays linear for very large clusters of near duplicates or templated pages, and no candidate is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import RaggedArray, from_binary, from_matrix, map_texts
from salesloom.llm.columns import sanitize_text
from salesloom.llm.joins import broadcast_if_small, filter_by_keys, join_skewed_groups
from salesloom.llm.rare_shingles import rare_shingle_buckets
from salesloom.llm.sketches import (
    MAX_BANDS,
    MinHashConfig,
    compute_fingerprints,
    compute_minhashes,
)
from salesloom.operators.components import collapse_to_stars
from salesloom.operators.keyed import project, summarize
from salesloom.sources.scratch import materialize

# Upper bounds on the average block size. A tile contains one or two blocks.
BLOCK_DOCS = 256
BLOCK_BYTES = 2 << 20


def near_duplicate_groups(
    docs: DataFrame,
    sketching: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Two documents are linked when the Jaccard similarity of
    their full shingle sets is greater than or equal to the threshold. ``component_id`` is the smallest id in the
    connected component, and that document is the one kept.

    Null texts and texts without words have an empty shingle set and no links. Duplicate rows get the same result. Rows
    with a null id are excluded from matching and kept with a null component. Other columns are not read, and empty
    input returns no rows.
    """
    corpus = project(docs, doc_id=F.col("doc_id").cast("long"), text=sanitize_text())
    sketches = materialize(sketch_documents(corpus, sketching), "sketches")
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = summarize(
        sketches.filter(is_linkable),
        ["fingerprint", "signature", "band_keys"],
        doc_id=F.min("doc_id"),
        n_bytes=F.min_by("n_bytes", "doc_id"),
        copies=F.count("*"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    bands = distinct_sets.select(
        "doc_id", "n_bytes", F.posexplode("band_keys").alias("band", "bucket")
    )
    members = _build_neighbourhoods(bands, hub=F.min("doc_id"))
    member_ids = materialize(members.select("doc_id").distinct(), "member-ids")
    signatures = filter_by_keys(distinct_sets.select("doc_id", "signature"), member_ids)
    texts = materialize(
        filter_by_keys(corpus, member_ids).join(signatures, "doc_id"), "member-texts"
    )
    star_edges = collapse_to_stars(
        _link_tiles(_build_hub_tiles(members, block_docs), texts, sketching)
    )
    if not (
        split_members := _find_split_neighbourhoods(members, star_edges, block_docs)
    ).isEmpty():
        star_edges = _link_split_neighbourhoods(
            split_members, texts, star_edges, sketching, block_docs
        )

    duplicate_sets = distinct_sets.join(
        star_edges, F.col("doc_id") == F.col("node"), "left"
    ).filter("copies > 1 OR node = doc_id")
    duplicate_sets = materialize(
        project(
            duplicate_sets,
            "fingerprint",
            "copies",
            least=F.coalesce("lesser", "doc_id"),
        ),
        "groups",
    )
    doc_fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    clustered_docs = join_skewed_groups(
        doc_fingerprints.filter(is_linkable),
        duplicate_sets,
        "fingerprint",
        "copies",
        "left",
    )
    component = F.coalesce("least", "doc_id")
    return project(
        clustered_docs.unionByName(
            doc_fingerprints.filter(~is_linkable), allowMissingColumns=True
        ),
        "doc_id",
        "n_shingles",
        component_id=component,
        kept=component.eqNullSafe(F.col("doc_id")),
    )


def sketch_documents(
    docs: DataFrame, sketching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Compute a MinHash sketch for each row.

    Returns ``doc_id``, ``n_bytes``, ``n_shingles``, the shingle set's ``fingerprint``, ``signature`` and ``band_keys``.
    """

    def compute_sketches(texts: pa.Array) -> list:
        shingle_sets = sketching.shingle_sets(texts)
        minhashes = compute_minhashes(shingle_sets)
        return [
            from_binary(texts).sizes,
            shingle_sets.sizes,
            from_matrix(compute_fingerprints(shingle_sets)).to_binary(),
            from_matrix(sketching.signatures(minhashes)).to_binary(),
            from_matrix(sketching.band_keys(minhashes)).to_lists(),
        ]

    schema = "n_bytes long, n_shingles long, fingerprint binary, signature binary, band_keys array<long>"
    return map_texts(docs, compute_sketches, schema)


def _link_split_neighbourhoods(
    split_members: DataFrame,
    texts: DataFrame,
    star_edges: DataFrame,
    sketching: MinHashConfig,
    block_docs: int,
) -> DataFrame:
    """Find all links between the components of split neighbourhoods and merge them into ``star_edges``."""

    def merge_tile_links(star_edges: DataFrame, tiles: DataFrame) -> DataFrame:
        links = _link_tiles(tiles, texts, sketching)
        return (
            star_edges
            if links.isEmpty()
            else collapse_to_stars(star_edges.unionByName(links))
        )

    unresolved_docs = materialize(
        summarize(split_members, ["doc_id", "n_bytes", "component"], hub=F.min("hub")),
        "unsettled",
    )
    buckets = rare_shingle_buckets(
        texts.drop("signature").join(broadcast_if_small(unresolved_docs), "doc_id"),
        sketching,
    )
    if buckets.isEmpty():
        return star_edges
    # Use the member with the highest slack as the hub, since it links to the most other members.
    hub = F.min_by("doc_id", F.struct(F.negative("slack"), "doc_id"))
    members = _build_neighbourhoods(
        buckets.withColumn("band", F.expr(f"int(pmod(bucket, {MAX_BANDS}))")), hub
    )
    star_edges = merge_tile_links(
        star_edges, _with_components(_build_hub_tiles(members, block_docs), star_edges)
    )
    split_members = _find_split_neighbourhoods(members, star_edges, block_docs)
    return (
        star_edges
        if split_members.isEmpty()
        else merge_tile_links(
            star_edges, _build_cross_component_tiles(split_members, block_docs)
        )
    )


def _build_neighbourhoods(buckets: DataFrame, hub: Column) -> DataFrame:
    """Return one row per neighbourhood member, including the hub itself.

    Columns: ``hub``, ``doc_id``, ``n_bytes`` and a bitmask of the ``bands`` in which member and hub share a bucket.
    """
    hubs = summarize(buckets, ["bucket"], hub=hub, size=F.count("*")).filter("size > 1")
    bucket_members = join_skewed_groups(
        buckets, materialize(hubs, "hubs"), "bucket", "size"
    )
    members = summarize(
        bucket_members,
        ["hub", "doc_id"],
        n_bytes=F.max("n_bytes"),
        bands=F.expr("bit_or(1L << band)"),
    )
    return materialize(members, "neighbourhoods")


def _blocks_needed(n_docs: Column, n_bytes: Column, block_docs: int) -> Column:
    return F.ceil(
        F.greatest(n_docs / block_docs, F.least(n_docs, n_bytes / BLOCK_BYTES))
    )


def _random_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), F.col(blocks))


def _find_oversized_neighbourhoods(members: DataFrame, block_docs: int) -> DataFrame:
    """Return the ``hub``, ``size`` and number of ``blocks`` of each neighbourhood that needs more than one block."""
    blocks = _blocks_needed(F.count("*"), F.sum("n_bytes"), block_docs)
    return summarize(members, ["hub"], size=F.count("*"), blocks=blocks).filter(
        "blocks > 1"
    )


def _build_hub_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, and replicate the hub to all of them."""
    sized_members = join_skewed_groups(
        members,
        _find_oversized_neighbourhoods(members, block_docs),
        "hub",
        "size",
        "left",
    ).fillna({"blocks": 1})
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        F.array(_random_block("blocks"))
    )
    assignments = sized_members.withColumn("block", F.explode(blocks))
    return project(
        assignments,
        "hub",
        "doc_id",
        "bands",
        "block",
        other_block="block",
        component="doc_id",
    )


def _with_components(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = members.join(star_edges, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("component", F.coalesce("lesser", "doc_id")).drop(
        "node", "lesser"
    )


def _find_split_neighbourhoods(
    members: DataFrame, star_edges: DataFrame, block_docs: int
) -> DataFrame:
    """Return the members, with their ``component``, of oversized neighbourhoods that span multiple components.

    Hubs are excluded because they have already been compared with every member.
    """
    oversized_hubs = materialize(
        _find_oversized_neighbourhoods(members, block_docs).select("hub"),
        "crowded-hubs",
    )
    candidates = materialize(
        _with_components(
            filter_by_keys(members.filter("doc_id != hub"), oversized_hubs), star_edges
        ),
        "crowds",
    )
    split_hubs = summarize(
        candidates, ["hub"], is_divided=F.min("component") < F.max("component")
    ).filter("is_divided")
    return filter_by_keys(
        candidates, materialize(split_hubs.select("hub"), "divided-hubs")
    )


def _build_cross_component_tiles(
    split_members: DataFrame, block_docs: int
) -> DataFrame:
    """Build tiles that compare the members outside a neighbourhood's largest component with all of its members.

    Members outside the largest component occupy the first ``stray_blocks`` blocks. Pairs of the remaining blocks are
    skipped because their members are already connected.
    """
    component_sizes = summarize(
        split_members, ["hub", "component"], size=F.count("*"), n_bytes=F.sum("n_bytes")
    )
    largest = F.max(F.struct("size", "component", "n_bytes"))
    block_plans = summarize(
        component_sizes,
        ["hub"],
        members=F.sum("size"),
        largest=largest["component"],
        group_blocks=_blocks_needed(largest["size"], largest["n_bytes"], block_docs),
        stray_blocks=_blocks_needed(
            F.sum("size") - largest["size"],
            F.sum("n_bytes") - largest["n_bytes"],
            block_docs,
        ),
    )
    is_outside_largest = F.col("component") != F.col("largest")
    largest_component_block = F.col("stray_blocks") + _random_block("group_blocks")
    n_blocks_to_compare = F.col("stray_blocks") + F.when(
        is_outside_largest, F.col("group_blocks")
    ).otherwise(0)
    return project(
        join_skewed_groups(
            split_members, materialize(block_plans, "stray-plans"), "hub", "members"
        ),
        *("hub", "doc_id", "bands", "component"),
        block=F.when(is_outside_largest, _random_block("stray_blocks")).otherwise(
            largest_component_block
        ),
        other_block=F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1)),
    )


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, sketching: MinHashConfig
) -> DataFrame:
    """Compare documents within each tile and return edges from a component id (``node``) to a ``lesser`` one."""
    keyed_tiles = tiles.withColumns(
        {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
    )
    grouped = keyed_tiles.join(texts, "doc_id").groupBy("hub", "low", "high")
    return materialize(
        grouped.applyInArrow(
            lambda tile: _link_tile(tile, sketching), "node long, lesser long"
        ),
        "links",
    )


def _link_tile(tile: pa.Table, sketching: MinHashConfig) -> pa.Table:
    initial_components = tile["component"].to_numpy()
    bands = tile["bands"].to_numpy()
    block = tile["block"].to_numpy()
    other_block = tile["other_block"].to_numpy()
    signatures = from_binary(tile["signature"].combine_chunks()).values.reshape(
        len(tile), -1
    )
    shingle_hashes = sketching.shingle_sets(tile["text"].combine_chunks())
    vocabulary, shingle_ids = np.unique(shingle_hashes.values, return_inverse=True)
    shingle_sets = RaggedArray(shingle_ids, shingle_hashes.bounds)
    sizes = shingle_hashes.sizes
    in_current_doc = np.zeros(len(vocabulary), np.int32)
    doc_shingles = [shingle_sets.row(i) for i in range(len(tile))]
    threshold_num, threshold_den = sketching.exact_threshold.as_integer_ratio()

    components = initial_components.copy()
    for i in range(1, len(tile)):
        is_candidate = (
            (bands & bands[i] != 0)
            & (block == other_block[i])
            & (components != components[i])
        )
        candidates = np.flatnonzero(is_candidate[:i] & (sizes[:i] > 0))
        candidates = candidates[
            sketching.estimate(signatures[i], signatures[candidates])
            >= sketching.least_estimate
        ]
        if not len(candidates):
            continue
        in_current_doc[doc_shingles[i]] = 1
        candidate_shingles = np.concatenate(
            [doc_shingles[j] for j in candidates.tolist()]
        )
        overlaps = np.add.reduceat(
            in_current_doc[candidate_shingles],
            np.cumsum(sizes[candidates]) - sizes[candidates],
            dtype=np.int64,
        )
        in_current_doc[doc_shingles[i]] = 0
        to_merge = components[
            [
                i,
                *candidates[
                    overlaps * threshold_den
                    >= (sizes[i] + sizes[candidates] - overlaps) * threshold_num
                ],
            ]
        ]
        if len(to_merge) > 1:
            components[(components[:, None] == to_merge).any(axis=1)] = to_merge.min()
    nodes, first_indices = np.unique(initial_components, return_index=True)
    return pa.table({"node": nodes, "lesser": components[first_indices]}).filter(
        nodes != components[first_indices]
    )
