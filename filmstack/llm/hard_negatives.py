"""Mining hard negatives: rows of another label that score nearly as high as a
positive.

Anchors that point in similar directions form clusters.  For each cluster and
each block of rows, the rows are sorted once by an upper bound of their score
with any member: their length times the cosine of their angle to the centre,
less the widest angle of a member.  All members walk that one list from the top.
A member stops where the bound proves that no later row can change its result,
so what it finds is exact.

Spark deals pairs of an anchor slice and a block of rows to the tasks.  Both have
a bounded size, and the few rows that each task finds are merged by rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstack.session import materialize, ship_package

POSITIVES, NEGATIVES = 5, 5
#: Least share of the positive's score, in hundredths, of a hard negative.
LEAST_SHARE = 80
#: Vectors are compared in steps of 1 / SCALE.
SCALE = 256
#: Anchors in a slice and rows in a block, on average.
SLICE, BLOCK = 2_048, 8_192
#: Anchors in a cluster on average, and rows that members score at once.
MEMBERS, STRIDE = 64, 512
#: Above this length the products of whole numbers may not fit a double.
_LONGEST = 2.0**26
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def usable(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """id, label and vector in whole steps of the rows that have all three and
    only finite components.  Of rows with the same id the least stays.  Other
    columns are dropped."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    kept = kept.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), steps.alias("vector"))
    kept = materialize(kept, "vectors")
    if kept.select("id").distinct().count() < kept.count():
        least = kept.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        kept = materialize(least.select("id", "row.*"), "vectors")
    return kept


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _clusters(anchors: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Cluster numbers by direction (spherical k-means)."""
    unit = anchors / np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1e-12)
    centres = unit[:: max(1, MEMBERS)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return (unit @ centres.T).argmax(axis=1)


def _scores(members: np.ndarray, rows: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products as whole numbers."""
    if exact:
        return (members @ rows.T).astype(np.int64)
    return members.astype(np.int64) @ rows.astype(np.int64).T


class _Best:
    """The first ``most`` rows of each search: high scores first, then small
    ids.  ``floor`` is the least score that each search still takes."""

    def __init__(self, most: int, floor: np.ndarray):
        self.most, self.floor = most, floor
        self.owner, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score, ids = np.r_[self.owner, owner], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank < self.most
        last = rank == self.most - 1
        self.floor[owner[last]] = np.maximum(self.floor[owner[last]], score[last])
        self.owner, self.score, self.id = owner[kept], score[kept], ids[kept]


def _walk(members: np.ndarray, rows: np.ndarray, visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], exact: bool) -> None:
    """Show all members of a cluster the rows by falling upper bound.

    ``visit`` gets the members still walking, a part of ``rows`` by number and the
    scores, and returns the least score that each of them still takes."""
    lengths, sizes = np.linalg.norm(rows, axis=1), np.linalg.norm(members, axis=1)
    centre = (members / np.maximum(sizes, 1e-12)[:, None]).sum(axis=0)
    centre /= max(float(np.linalg.norm(centre)), 1e-12)
    angle = np.arccos(np.clip(rows @ centre / np.maximum(lengths, 1e-12), -1, 1))
    widest = np.arccos(np.clip(members @ centre / np.maximum(sizes, 1e-12), -1, 1)).max()
    # A little more than the bound, for the rounding of angles.
    bound = lengths * np.cos(np.clip(angle - widest - 1e-6, 0, np.pi))
    order = np.argsort(-bound, kind="stable")
    walking = np.arange(len(members))
    for start in range(0, len(order), STRIDE):
        part = order[start : start + STRIDE]
        least = visit(walking, part, _scores(members[walking], rows[part], exact))
        if start + STRIDE < len(order):
            top = bound[order[start + STRIDE]] * sizes[walking]
            walking = walking[top + 1e-6 * np.abs(top) + 1 >= least]
            if not len(walking):
                return


@dataclass
class _Side:
    """Rows as arrays."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Side:
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector"), width))

    def take(self, at: np.ndarray) -> _Side:
        return _Side(self.id[at], self.label[at], self.vector[at])


def _best_positives(members: _Side, rows: _Side, exact: bool) -> _Best:
    best = _Best(POSITIVES, np.full(len(members.id), _LOWEST))

    def visit(walking: np.ndarray, part: np.ndarray, scores: np.ndarray) -> np.ndarray:
        taken = (members.label[walking, None] == rows.label[part]) & (members.id[walking, None] != rows.id[part])
        i, k = np.nonzero(taken & (scores >= best.floor[walking, None]))
        best.add(walking[i], scores[i, k], rows.id[part[k]])
        return best.floor[walking]

    _walk(members.vector, rows.vector, visit, exact)
    return best


def _best_negatives(members: _Side, rows: _Side, limits: np.ndarray, exact: bool) -> _Best:
    """One search for every member and positive, numbered in this order;
    ``limits`` are the positives' scores."""
    # -(-x // 100) rounds up.  A search without a positive takes nothing.
    floor = np.where(limits > _LOWEST, -(-LEAST_SHARE * limits // 100), _HIGHEST)
    best = _Best(NEGATIVES, floor.ravel())

    def visit(walking: np.ndarray, part: np.ndarray, scores: np.ndarray) -> np.ndarray:
        other = members.label[walking, None] != rows.label[part]
        for j in range(POSITIVES):
            search = walking * POSITIVES + j
            i, k = np.nonzero(other & (scores <= limits[walking, j, None]) & (scores >= best.floor[search, None]))
            best.add(search[i], scores[i, k], rows.id[part[k]])
        return best.floor.reshape(-1, POSITIVES)[walking].min(axis=1)

    _walk(members.vector, rows.vector, visit, exact)
    return best


def _search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best positives of a block for every anchor or, where anchors come with
    their positives, the best negatives for each of these."""
    found = [np.zeros((5, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (anchors, rows))
        a, r = _Side.of(anchors, width), _Side.of(rows, width)
        exact = max(float(np.linalg.norm(x.vector, axis=1).max()) for x in (a, r)) < _LONGEST
        negatives = "positives" in anchors.column_names
        ids, limits = np.zeros((len(a.id), POSITIVES), np.int64), np.full((len(a.id), POSITIVES), _LOWEST)
        if negatives:
            for i, positives in enumerate(anchors.column("positives").to_pylist()):
                for j, p in enumerate(positives):
                    ids[i, j], limits[i, j] = p["id"], p["score"]
        cluster = _clusters(a.vector)
        for own in (np.flatnonzero(cluster == c) for c in np.unique(cluster)):
            if negatives:
                best = _best_negatives(a.take(own), r, limits[own], exact)
                member, j = np.divmod(best.owner, POSITIVES)
            else:
                best = _best_positives(a.take(own), r, exact)
                member, j = best.owner, np.zeros_like(best.owner)
            at = own[member]
            found.append(np.stack([a.id[at], ids[at, j], limits[at, j], best.id, best.score]))
    names = [c.split()[0] for c in _FOUND.split(", ")]
    return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))


def _meet(anchors: DataFrame, rows: DataFrame, slices: int, blocks: int) -> DataFrame:
    """Search every block of rows for every slice of anchors."""

    def number(name: str, of: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(of)).cast("int").alias(name)

    def each(name: str, of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1))).alias(name)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right)

    # Anchors may be part of ``rows``; new names keep the two apart in the plan.
    a = anchors.toDF(*anchors.columns).select("*", number("slice", slices)).select("*", each("block", blocks))
    r = rows.select("*", number("block", blocks)).select("*", each("slice", slices))
    return a.groupBy("slice", "block").cogroup(r.groupBy("slice", "block")).applyInArrow(search, _FOUND)


def _first(found: DataFrame, most: int, *owner: str) -> DataFrame:
    order = Window.partitionBy(*owner).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Up to NEGATIVES hard negatives for every anchor and each of its POSITIVES
    best rows of the same label: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Both tables come from ``usable``; each id stands there once.  Scores are inner
    products of the vectors in whole steps; a hundred times one must fit a long.  High ones come
    first, ties by smaller id.  A hard negative has another label and scores at
    least LEAST_SHARE hundredths of the positive, and at most as much.  A row is no
    positive of the anchor with its own id.  Vectors of unlike length compare as if
    the short one ended in zeros.  An anchor without positives or hard negatives
    has no rows."""
    ship_package(rows.sparkSession)
    slices, blocks = (max(1, math.ceil(t.count() / size)) for t, size in ((anchors, SLICE), (rows, BLOCK)))
    positives = _first(_meet(anchors, rows, slices, blocks), POSITIVES, "anchor_id")
    lists = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    searched = materialize(anchors.join(lists, "id"), "positives")
    found = _first(_meet(searched, rows, slices, blocks), NEGATIVES, "anchor_id", "positive_id")
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
