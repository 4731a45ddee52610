"""Removing long passages that a corpus holds more than once.

A passage is a string of ``length`` bytes.  The places where equal passages
start stand together in suffix order, so the suffixes before and after a place
give its earlier and later matches (the longest-previous-factor array, cut off
at ``length``, and its mirror image).

A suffix array of the whole corpus fits no task, so places are first grouped:

1.  Every passage chooses an anchor, its piece of ``_ANCHOR`` bytes with the
    smallest hash.  Equal passages choose equal anchors.  Neighbouring places
    with one anchor form a run, about one per hundred bytes.
2.  Only runs whose anchor occurs elsewhere go on.  Runs with equal bytes
    collapse to one, so a passage with very many copies costs no more than one
    with two.
3.  The texts of the remaining runs are cut out, gathered by anchor and put in
    suffix order there.  Anchors with too many different runs for one task have
    each of their passages counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.llm.common import read_table
from filmstack.session import materialize, ship_package

LENGTH = 400
_ANCHOR = 160
#: Up to this many anchors go to every executor.
MOST_SENT = 2_000_000
#: Runs put in suffix order together, and most of one anchor that may be.
RUNS_EACH, MOST_RUNS = 3_000, 4_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base & (2**64 - 1), np.uint64)], dtype=np.uint64)


_BLOCK = 1 << 16
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)


def _piece_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every place, block by block."""
    made = []
    for start in range(0, len(data) - length + 1, _BLOCK - length + 1):
        part = data[start : start + _BLOCK].astype(np.uint64)
        if len(part) < length:
            break
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _UP[: len(part)], out=sums[1:])
        x = (sums[length:] - sums[:-length]) * _DOWN[: len(part) - length + 1]
        x = (x ^ (x >> _HALF)) * _MIX
        made.append(x ^ (x >> _HALF))
    return np.concatenate(made)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.r_[x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)].reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: bytes, length: int) -> list[np.ndarray]:
    """Anchor, first place and number of places of every run, and whether its
    anchor stands there twice, as in text that repeats itself."""
    if len(data) < length:
        return [np.zeros(0, kind) for kind in (np.int64, np.int32, np.int32, bool)]
    anchor = min(_ANCHOR, length)
    width = length - anchor + 1
    pieces = _piece_hashes(np.frombuffer(data, np.uint8), anchor)
    least = _sliding_least(pieces, width)
    firsts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    # A piece is an anchor if it is the least of any passage around it.
    around = ~_sliding_least(~np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)], width)
    chosen = pieces[pieces == around]
    twice = chosen[1:][chosen[1:] == chosen[:-1]]
    # Such text can keep one anchor for long; its runs are cut.
    sizes = np.diff(np.r_[firsts, len(least)])
    if sizes.max() > length:
        firsts = np.concatenate([np.arange(a, a + n, length) for a, n in zip(firsts, sizes, strict=True)])
        sizes = np.diff(np.r_[firsts, len(least)])
    anchors = least[firsts]
    return [anchors.view(np.int64), firsts.astype(np.int32), sizes.astype(np.int32), np.isin(anchors, twice)]


_RUNS = "text_key long, runs array<struct<anchor:long,content:long,first:int,places:int,twice:boolean>>"
_PART = "anchor long, content long, first int, bytes binary, hashes array<long>"
_RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        found, contents, ends = [], [], [0]
        for text in batch.column(2):
            data = (text.as_py() or "").encode()
            found.append(_runs(data, length))
            places = zip(found[-1][1].tolist(), found[-1][2].tolist(), strict=True)
            contents += [xxhash.xxh3_64_intdigest(data[i : i + n + length - 1]) for i, n in places]
            ends.append(len(contents))
        anchor, *rest = (np.concatenate(x) for x in zip(*found, strict=True))
        fields = [anchor, np.array(contents, np.uint64).view(np.int64), *rest]
        names = ["anchor", "content", "first", "places", "twice"]
        items = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=names)
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), runs], names=["doc", "text_key", "runs"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every run, or the hashes of its passages if it is to be
    counted."""
    names = ["anchor", "content", "first", "bytes", "hashes"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
    for batch in batches:
        owners, rows = [], []
        for i, runs in enumerate(batch.column(2)):
            data = (batch.column(1)[i].as_py() or "").encode()
            for run in runs.as_py():
                part, hashes = data[run["first"] : run["first"] + run["places"] + length - 1], None
                if run["many"]:
                    hashes = [xxhash.xxh3_64_intdigest(part[j : j + length]) - 2**63 for j in range(run["places"])]
                    part = None
                owners.append(i)
                rows.append((run["anchor"], run["content"], run["first"], part, hashes))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *made], names=["doc", *names])


def passage_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every place by its next ``length`` bytes; equal passages share a
    rank.  Places nearer to the end than that have no meaning."""
    padded = np.r_[data, np.zeros(length, np.uint8)]
    n, known = len(data), min(4, length)
    rank = np.zeros(n, np.uint64)
    for i in range(known):
        rank = (rank << np.uint64(8)) | padded[i : i + n]
    while known < length:
        step = min(known, length - known)  # the second half may overlap the first
        later = np.r_[rank[step:], np.zeros(min(step, n), np.uint64)][:n]
        order = np.argsort(key := (rank << _HALF) | later, kind="stable")
        new = np.r_[False, key[order][1:] != key[order][:-1]]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        known += step
    return rank


def matches(parts: list[bytes], length: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For every part, the places whose passage also starts at an earlier place
    (in the order of ``parts``), and at a later one."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.cumsum([0, *map(len, parts)])
    places = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts[:-1], starts[1:], strict=True)])
    rank = passage_ranks(data, length)[places]
    order = np.argsort(rank, kind="stable")  # suffix order; equal passages by place
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[places[order[1:][same]]] = True
    later[places[order[:-1][same]]] = True
    cuts = starts[1:-1]
    return [np.flatnonzero(x) for x in np.split(earlier, cuts)], [np.flatnonzero(x) for x in np.split(later, cuts)]


def _ranges(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of every gapless row of places."""
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.r_[0, breaks + 1]].tolist(), places[np.r_[breaks, len(places) - 1]].tolist(), strict=True))


_SPANS = "array<struct<a:int,b:int>>"
_FOUND = f"anchor long, content long, earlier {_SPANS}, any {_SPANS}"


def _match(table: pa.Table, length: int) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: (r["doc"] is not None, r["doc"], r["first"]))
    earlier, later = matches([r["bytes"] for r in rows], length)
    spans = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    as_spans = lambda found: pa.array([[{"a": a, "b": b} for a, b in _ranges(x)] for x in found], spans)
    return pa.table({
        "anchor": pa.array([r["anchor"] for r in rows], pa.int64()),
        "content": pa.array([r["content"] for r in rows], pa.int64()),
        "earlier": as_spans(earlier),
        "any": as_spans([np.union1d(x, y) for x, y in zip(earlier, later, strict=True)]),
    })


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            kept, at, count = [], 0, 0
            last = None
            for span in sorted(spans.as_py() or (), key=lambda s: (s["a"], s["b"])):
                a, b = span["a"], span["b"] + length
                if last is None or a > last:
                    count += 1
                    kept.append(data[at:a])
                last = at = max(b, at)
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(left), count, hashlib.sha256(left).hexdigest(), left))
        n, removed, spans, digest, left = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digest, pa.string()), pa.array(left, pa.binary())],
            names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def _sendable(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df``, marked for sending to every executor if ``rows`` are few."""
    return F.broadcast(df) if rows.count() <= MOST_SENT else df


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = True, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with the bytes left after every passage of
    ``length`` bytes that the table holds elsewhere is removed.

    Columns: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (gapless removed
    stretches), ``kept_sha256`` and ``kept``, the remaining bytes.  With
    ``keep_first`` the first copy stays, in the order of ``key`` and place;
    otherwise every copy goes.  All passages are judged on the input.  They
    may overlap, may lie in one document, and never span two.  A null text
    counts as empty; texts shorter than ``length`` stay whole.  Repeated rows
    are copies of each other, and with ``keep_first`` rows of one key and text
    share their fate."""
    ship_package(docs.sparkSession)
    body = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def schema(columns: str) -> T.StructType:
        return T.StructType([T.StructField("doc", docs.schema[key].dataType), *T._parse_datatype_string(columns)])

    runs = materialize(body.mapInArrow(partial(_find_runs, length=length), schema(_RUNS)), "runs").select("doc", "text_key", F.inline("runs"))

    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
    anchors = anchors.where("n > 1 or twice").select("anchor")
    anchors = materialize(anchors, "anchors")
    runs = materialize(runs.join(_sendable(anchors, anchors), "anchor"), "shared-runs")
    contents = runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("doc", "first", "text_key", "places")).alias("at")
    )
    contents = materialize(contents, "run-contents")

    # Different runs around one anchor may still share passages.
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("again"))
    several = several.where("n > 1 or again")
    mixed = contents.join(several, "anchor").select("anchor", "content", "at.*", (F.col("n") > MOST_RUNS).alias("many"))
    mixed = materialize(mixed, "mixed-runs")
    cuts = mixed.groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("anchor", "content", "first", "places", "many")).alias("cuts")
    )
    cuts = cuts.withColumnsRenamed({"doc": "_doc", "text_key": "_text"})
    same = body["doc"].eqNullSafe(F.col("_doc")) & (body["text_key"] == F.col("_text"))
    parts = body.join(_sendable(cuts, mixed), same).select("doc", "text", "cuts")
    parts = materialize(parts.mapInArrow(partial(_cut, length=length), schema(_PART)), "run-bytes")

    def match(table: pa.Table) -> pa.Table:
        return _match(table, length)

    shares = max(1, mixed.count() // RUNS_EACH)
    few = parts.where(F.col("hashes").isNull()).drop("hashes")
    found = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shares)).alias("share")).applyInArrow(match, _FOUND)
    found = found.unionByName(_count_passages(parts.where(F.col("hashes").isNotNull())))
    found = found.dropDuplicates(["anchor", "content"])

    whole = F.array(F.struct(F.lit(0).alias("a"), (F.col("places") - 1).alias("b")))
    judged = runs.join(contents.select("anchor", "content", "copies", "at"), ["anchor", "content"])
    judged = judged.join(found, ["anchor", "content"], "left")
    if keep_first:
        is_first = F.struct("doc", "first").eqNullSafe(F.struct("at.doc", "at.first"))
        spans = F.when(is_first, F.col("earlier")).otherwise(whole)
    else:
        spans = F.when(F.col("copies") > 1, whole).otherwise(F.col("any"))
    moved = F.transform(spans, lambda x: F.struct((x["a"] + F.col("first")).alias("a"), (x["b"] + F.col("first")).alias("b")))
    removed = judged.select("doc", "text_key", moved.alias("spans")).where(F.size("spans") > 0)
    removed = materialize(removed, "repeated-spans")
    lists = removed.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text")).agg(
        F.flatten(F.collect_set("spans")).alias("spans")
    )
    judged_docs = body.join(_sendable(lists, removed), same, "left").select("doc", "text", "spans")
    return judged_docs.mapInArrow(partial(_remove, length=length), schema(_RESULT)).withColumnRenamed("doc", key)


def _count_passages(parts: DataFrame) -> DataFrame:
    """Matches of single passages by their hashes."""
    places = parts.select("doc", "anchor", "content", "first", F.posexplode("hashes").alias("place", "hash"))
    firsts = places.groupBy("anchor", "hash").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "place")).alias("least")
    )
    again = places.join(firsts.where("n > 1"), ["anchor", "hash"])
    span = F.struct(F.col("place").alias("a"), F.col("place").alias("b"))
    later = ~F.struct("doc", "first", "place").eqNullSafe(F.col("least"))
    return again.groupBy("anchor", "content").agg(
        F.collect_list(F.when(later, span)).alias("earlier"), F.collect_list(span).alias("any")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without any copy of a repeated passage."""
    docs = read_table(spark, root, "documents")
    return remove_repeats(docs, keep_first=False).drop("kept")
