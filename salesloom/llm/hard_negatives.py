"""Hard negative mining for contrastive training: rows with another label that score just below a true positive.

The search is exact. Anchors with similar directions are grouped into bounded blocks, each with a spanning tree, and
candidates are hash-partitioned by id into bounded blocks. Each task searches one *tile* (an anchor block paired with a
candidate block) using the bounds from ``anchor_trees`` and emits only its top k. Nothing is broadcast or collected,
and neither frequent labels nor duplicate vectors cause skew. The first pass over the tiles finds the positives, whose
scores define the score windows for the second pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.anchor_trees import (
    MAX_NORM,
    Anchor,
    Candidates,
    search_windows,
    build_spanning_tree,
)
from salesloom.llm.arrays import from_lists
from salesloom.operators.keyed import project, summarize, top_per_key
from salesloom.operators.ranking import with_position
from salesloom.sources.scratch import materialize

# Vector components per candidate block. An anchor block holds an eighth as many, and its row count is capped.
BLOCK_VALUES = 1 << 20
MAX_TREE_ANCHORS = 2048
UNBOUNDED_SCORE_WINDOW = (
    "array(struct(-9223372036854775807L AS least, 9223372036854775807L AS greatest))"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_share`` and ``greatest_share`` times its positive's score, inclusive: lower
    scores give no training signal, and higher ones are likely mislabelled. Components are multiplied by ``scale`` and
    rounded down, so that scores are exact integers.
    """

    positives: int = 5
    negatives: int = 10
    least_share: float = 0.3
    greatest_share: float = 0.9
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.least_share <= self.greatest_share <= 2
        ):
            raise ValueError(f"nothing can be mined with {self}")


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Both inputs need integer ``vec_id`` and ``label`` columns and an ``embedding``. Candidates are ranked by inner
    product with the anchor, with ties broken by the smaller id. Positives are the top rows with the anchor's label,
    excluding the anchor itself. Each is paired with the top rows of other labels within its score window. A positive
    with an empty window, including any that scores below 0, produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the minimum by label and vector. Short vectors are zero-padded. A scaled norm above ``MAX_NORM`` raises
    ``ValueError``, since scores could overflow. Other columns are ignored. Empty input returns an empty result.
    """
    anchors = _quantize_vectors(anchors, config.scale)
    candidates = _quantize_vectors(candidates, config.scale)
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    max_dim, max_norm = (
        anchors.union(candidates).agg(F.max(F.size("vector")), F.max(norm)).first()
    )
    if (max_norm or 0) > MAX_NORM:
        raise ValueError(
            f"a vector has the scaled norm {max_norm:.3g}; lower the scale to keep scores within 64 bits"
        )
    rows_per_block = math.ceil(block_values / (max_dim or 1))
    tiles = _Tiles(
        anchors,
        candidates,
        min(math.ceil(rows_per_block / 8), MAX_TREE_ANCHORS),
        rows_per_block,
    )

    matches = tiles.search(
        anchors.selectExpr("vec_id", f"{UNBOUNDED_SCORE_WINDOW} AS windows"),
        config.positives,
        same_label=True,
    )
    positives = project(
        matches,
        "anchor_id",
        window=F.col("position") - 1,
        positive_id="vec_id",
        positive_score="score",
    )
    positives = materialize(positives, "positives")

    def scale_positive_score(ratio: float) -> Column:
        return F.col("positive_score") * F.lit(Decimal(str(ratio)))

    bounds = {
        "least": F.ceil(scale_positive_score(config.least_share)),
        "greatest": F.floor(scale_positive_score(config.greatest_share)),
    }
    window = F.struct(
        "window", *(bound.cast("long").alias(name) for name, bound in bounds.items())
    )
    windows = summarize(
        positives, ["anchor_id"], windows=F.array_sort(F.collect_list(window))
    )
    negatives = tiles.search(
        windows.withColumnRenamed("anchor_id", "vec_id"),
        config.negatives,
        same_label=False,
    )
    return project(
        negatives.join(positives, ["anchor_id", "window"]),
        "anchor_id",
        "positive_id",
        rank="position",
        negative_id="vec_id",
        positive_score="positive_score",
        negative_score="score",
    )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Return the ``vec_id``, ``label`` and integer-quantized ``vector`` of valid rows, deduplicated by id."""
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    valid_df = df.dropna(subset=["vec_id", "label"]).filter(
        F.forall(components, lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    quantized_df = project(
        valid_df,
        vec_id=F.col("vec_id").cast("long"),
        label=F.col("label").cast("long"),
        vector=vector,
    )
    deduped_df = summarize(
        quantized_df, ["vec_id"], row=F.min(F.struct("label", "vector"))
    )
    return materialize(deduped_df.select("vec_id", "row.*"), "vectors")


class _Tiles:
    """The Cartesian product of anchor blocks, each with its spanning tree, and candidate blocks."""

    def __init__(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        rows_per_tree: int,
        rows_per_block: int,
    ):
        n_trees = math.ceil(anchors.count() / rows_per_tree) or 1
        n_blocks = math.ceil(candidates.count() / rows_per_block) or 1
        signs_df = anchors.withColumn(
            "signs", F.transform(F.slice("vector", 1, 64), lambda x: x < 0)
        )
        ranked_df = with_position(signs_df, [], ["signs", "vec_id"])
        ranked_df = ranked_df.selectExpr(
            "vec_id",
            "label",
            "vector",
            f"int((position - 1) DIV {rows_per_tree}) AS tree",
        )
        schema = "vec_id long, label long, vector array<long>, tree int, step long, parent long"
        trees = materialize(
            ranked_df.groupBy("tree").applyInArrow(_build_anchor_tree, schema),
            "anchor-trees",
        )
        self._anchors = trees.withColumn(
            "block", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        )
        self._candidates = candidates.selectExpr(
            "*",
            f"explode(sequence(0, {n_trees - 1})) AS tree",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
        )

    def search(self, windows: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return the top candidates' ``vec_id``, ``score`` and ``position`` per ``anchor_id`` and ``window``."""

        def search_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_tile(anchors, candidates, top_k, same_label)

        queries = self._anchors.join(windows, "vec_id", "left")
        tiles = queries.groupBy("tree", "block").cogroup(
            self._candidates.groupBy("tree", "block")
        )
        matches = tiles.applyInArrow(
            search_tile, "anchor_id long, window long, vec_id long, score long"
        )
        return top_per_key(
            matches, ["anchor_id", "window"], [F.desc("score"), "vec_id"], top_k
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = from_lists(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), rows.sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix


def _build_anchor_tree(anchors: pa.Table) -> pa.Table:
    steps, parents = build_spanning_tree(_to_matrix(anchors["vector"]))
    return anchors.append_column("step", [steps]).append_column("parent", [parents])


def _search_tile(
    anchors: pa.Table, block: pa.Table, top_k: int, same_label: bool
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(anchors) and len(block):
        anchors = anchors.sort_by("step")
        block = block.sort_by("vec_id")
        vectors = _to_matrix(
            pa.chunked_array([*anchors["vector"].chunks, *block["vector"].chunks])
        )
        anchor_vectors, candidate_vectors = np.split(vectors, [len(anchors)])
        traversal = []
        for row, vector in zip(
            anchors.drop_columns("vector").to_pylist(), anchor_vectors, strict=True
        ):
            windows = [
                (window["least"], window["greatest"]) for window in row["windows"] or []
            ]
            traversal.append(
                Anchor(row["vec_id"], row["label"], vector, row["parent"], windows)
            )
        max_anchor_norm = np.linalg.norm(anchor_vectors, axis=1).max()
        candidates = Candidates(
            block["vec_id"].to_numpy(),
            block["label"].to_numpy(),
            candidate_vectors,
            max_anchor_norm,
        )
        results += [
            np.stack(np.broadcast_arrays(*matches))
            for matches in search_windows(traversal, candidates, top_k, same_label)
        ]
    return pa.table(
        list(np.hstack(results)), ["anchor_id", "window", "vec_id", "score"]
    )
