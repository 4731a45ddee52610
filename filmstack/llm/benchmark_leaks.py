"""Finding benchmark items in documents, also where they were reworded.

Documents and items meet in a latent space.  Passages of documents are TF-IDF
vectors over the terms that tell the items apart; a randomised singular value
decomposition, summed over all passages by Spark, gives the basis.  A passage
close to an item by cosine is a candidate.  A candidate counts as a leak if the
longest common subsequence of words covers most of the item, or covers
somewhat less and also the item's closing words, which hold the answer.

Items of few different words give the latent space too little to go by.  They are
leaks where a document holds all their words in a row, and so is any item found
that way.  Items of one or two words are part of any text and are left out.

Items go in blocks.  A block has fewer items than the space has dimensions, and
its items take part in the decomposition, so no item is lost in the projection.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.llm.common import read_table, worker_table
from filmstack.session import materialize, ship_package

#: Items per block, and dimensions of the latent space.
BLOCK, DIMENSIONS = 200, 256
#: Words per passage; each overlaps half of the next.
PASSAGE = 64
MIN_COSINE = 0.4
#: Least share of an item's words, alone or with the answer.
COPIED, REWORDED = 0.75, 0.6
ANSWER_WORDS, ANSWER_SHARE = 6, 0.8
#: Different terms in a passage worth looking at: half of LEAST_TERMS.
PASSAGE_TERMS = 4
#: Terms in more than this share of the items, or of the documents, don't tell
#: items apart ...
COMMON = 0.02
#: ... but every item keeps at least so many of its own.
LEAST_TERMS = 8
#: Words of the shortest item, and different words up to which items are also
#: searched for exactly.
SHORTEST, FEW_WORDS = 3, 12
#: Partial sums of the decomposition that are added up on the driver.
PARTS = 64
#: Up to this many documents with candidates go to every executor.
MOST_SENT = 500_000
_EDGES = b".,;:!?\"'()[]{}<>|*#$%&-"


def _plain(word: bytes) -> bytes:
    return word.lower().strip(_EDGES)


def _words(text: str | None) -> list[bytes]:
    return [w for w in map(_plain, (text or "").encode().split()) if w]


class _Terms(dict):
    """Term numbers of spelled words; -1 for words that are no term."""

    def __init__(self, terms: dict[bytes, int], most: int = 500_000):
        self.terms, self.most = terms, most

    def __missing__(self, word: bytes) -> int:
        number = self.terms.get(_plain(word), -1)
        if len(self) < self.most:
            self[word] = number
        return number


def _telling_terms(items: list[list[bytes]]) -> dict[bytes, int]:
    held = Counter(w for words in items for w in set(words))
    telling = {w for w, n in held.items() if n <= max(1, COMMON * len(items))}
    for words in items:
        telling.update(sorted(set(words), key=lambda w: (held[w], w))[:LEAST_TERMS])
    return {w: i for i, w in enumerate(sorted(telling))}


def _hits(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Places and numbers of the terms of every document that has enough."""
    table = _Terms(terms)
    for batch in batches:
        rows, places, numbers = [], [], []
        for i, text in enumerate(batch.column(2)):
            words = (text.as_py() or "").encode().split()
            found = np.fromiter(map(table.__getitem__, words), np.int32, len(words))
            at = np.flatnonzero(found >= 0)
            if len(at) >= PASSAGE_TERMS:
                rows.append(i)
                places.append(at.astype(np.int32))
                numbers.append(found[at])
        take, ints = pa.array(rows, pa.int64()), pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(places, ints), pa.array(numbers, ints)],
            names=["doc", "text_key", "places", "terms"],
        )


def _passages(places: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First word and terms of the passages that hold enough terms."""
    if len(places) < PASSAGE_TERMS:
        return
    starts = np.arange(0, places[-1] + 1, PASSAGE // 2)
    firsts, lasts = np.searchsorted(places, starts), np.searchsorted(places, starts + PASSAGE)
    for i in np.flatnonzero(lasts - firsts >= PASSAGE_TERMS).tolist():
        found = terms[firsts[i] : lasts[i]]
        if len(set(found.tolist())) >= PASSAGE_TERMS:
            yield int(starts[i]), found


def _rows(places: pa.Array, terms: pa.Array, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and terms of each document, without terms of no weight."""
    for p, t in zip(places, terms, strict=True):
        found = t.values.to_numpy(zero_copy_only=False)
        kept = weights[found] > 0
        yield p.values.to_numpy(zero_copy_only=False)[kept], found[kept]


def _project(passages: list[np.ndarray], weighted: np.ndarray) -> np.ndarray:
    """Sums of the weighted rows of each passage's terms, at unit length."""
    starts = np.cumsum([0, *map(len, passages)])[:-1]
    sums = np.add.reduceat(weighted[np.concatenate(passages)], starts, axis=0)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _gather(batches: Iterator[pa.RecordBatch], weights: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    """This task's part of (A^T A) times a random matrix, for passages A."""
    random = weights[:, None] * _random(len(weights), seed)
    total = np.zeros(random.shape, np.float32)
    for batch in batches:
        found = [t for row in _rows(batch.column(0), batch.column(1), weights) for _, t in _passages(*row)]
        for i in range(0, len(found), 4096):
            part = found[i : i + 4096]
            terms, owner = np.concatenate(part), np.repeat(np.arange(len(part)), [len(t) for t in part])
            sums = np.add.reduceat(random[terms], np.cumsum([0, *map(len, part)])[:-1], axis=0)
            order = np.argsort(terms, kind="stable")
            held, at = np.unique(terms[order], return_index=True)
            total[held] += weights[held, None] * np.add.reduceat(sums[owner[order]], at, axis=0)
    yield pa.RecordBatch.from_pydict({"sum": pa.array([total.tobytes()], pa.binary())})


def _random(terms: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((terms, DIMENSIONS), np.float32)


def _basis(hits: DataFrame, items: list[np.ndarray], weights: np.ndarray, seed: int = 7) -> np.ndarray:
    """Orthonormal basis of the latent space, one row per term."""
    parts = hits.select("places", "terms").coalesce(PARTS).mapInArrow(partial(_gather, weights=weights, seed=seed), "sum binary")
    random = _random(len(weights), seed)
    total = sum((np.frombuffer(r["sum"], np.float32).reshape(random.shape) for r in parts.toLocalIterator()), np.zeros_like(random))
    own = np.zeros((len(items), len(weights)), np.float32)
    for row, terms in zip(own, items, strict=True):
        np.add.at(row, terms, weights[terms])
    # Weigh the items up so that they lie in the space whatever the corpus holds.
    mine = own.T @ (own @ random)
    total = total / max(float(np.linalg.norm(total)), 1e-9) + 100 * mine / max(float(np.linalg.norm(mine)), 1e-9)
    return np.linalg.qr(total.astype(np.float64))[0].astype(np.float32)


def _search(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, basis: np.ndarray, latent: np.ndarray, first: int
) -> Iterator[pa.RecordBatch]:
    """Passages and items whose cosine is high enough."""
    weighted = weights[:, None] * basis
    for batch in batches:
        owners, starts, found = [], [], []
        for i, row in enumerate(_rows(batch.column(2), batch.column(3), weights)):
            for start, terms in _passages(*row):
                owners.append(i)
                starts.append(start)
                found.append(terms)
        hits = [np.zeros((0, 2), np.int64)]
        for i in range(0, len(found), 4096):
            cosine = _project(found[i : i + 4096], weighted) @ latent.T
            hits.append(np.argwhere(cosine >= MIN_COSINE) + [i, 0])
        at, item = np.concatenate(hits).T
        take = pa.array(np.array(owners, np.int64)[at] if len(at) else [], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take),
             pa.array(np.array(starts, np.int32)[at] if len(at) else [], pa.int32()), pa.array((item + first).astype(np.int32))],
            names=["doc", "text_key", "start", "item"],
        )


def common_words(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, 1 bit per word of ``item``."""
    masks: dict[bytes, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if mask := masks.get(w):
            both = row & mask
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


def _automaton(items: tuple[tuple[int, bytes], ...]) -> ahocorasick.Automaton:
    """Finds texts of plain words with a space on either side, byte for byte."""
    search, same = ahocorasick.Automaton(), {}
    for number, words in items:
        same.setdefault(words.decode("latin-1"), []).append(number)
    for words, numbers in same.items():
        search.add_word(words, numbers)
    search.make_automaton()
    return search


def _spaced(words: list[bytes]) -> bytes:
    return b" %s " % b" ".join(words)


def _search_exactly(batches: Iterator[pa.RecordBatch], items: tuple[tuple[int, bytes], ...]) -> Iterator[pa.RecordBatch]:
    search = worker_table(_automaton, items)
    for batch in batches:
        owners, found = [], []
        for i, text in enumerate(batch.column(2)):
            held = {n for _, numbers in search.iter(_spaced(_words(text.as_py())).decode("latin-1")) for n in numbers}
            owners += [i] * len(held)
            found += sorted(held)
        take = pa.array(owners, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(found, pa.int32()), pa.array([1.0] * len(found), pa.float64())],
            names=["doc", "text_key", "item", "share"],
        )


def _verify(batches: Iterator[pa.RecordBatch], items: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, found, shares = [], [], []
        for i, (text, candidates) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            words = [_plain(w) for w in (text.as_py() or "").encode().split()]
            best: dict[int, float] = {}
            for c in candidates.as_py():
                item = items[c["item"]]
                around = words[max(0, c["start"] - len(item)) : c["start"] + PASSAGE + len(item)]
                share = common_words(item, around) / len(item)
                answer = item[-ANSWER_WORDS:]
                if share >= COPIED or share >= REWORDED and common_words(answer, around) >= ANSWER_SHARE * len(answer):
                    best[c["item"]] = max(share, best.get(c["item"], 0.0))
            owners += [i] * len(best)
            found += best
            shares += best.values()
        take = pa.array(owners, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(found, pa.int32()), pa.array(shares, pa.float64())],
            names=["doc", "text_key", "item", "share"],
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """One row (``key``, ``item_key``, ``share``) for every benchmark item that
    a document holds; ``share`` is the part of the item's words found in order.

    The benchmark is a small table and is read to the driver.  Items of fewer than
    SHORTEST words are left out.  Null and empty texts hold nothing.  Repeated documents
    and items are reported once for each key."""
    found = _leaks(docs, benchmark, key, text, item_key)
    return found.groupBy(F.col("doc").alias(key), item_key).agg(F.max("share").alias("share"))


def _leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item_key: str) -> DataFrame:
    """``find_leaks`` by ``doc`` and ``text_key`` (a hash of the text), since
    keys may be null or repeated."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = [(r[0], w) for r in benchmark.select(item_key, "text").collect() if len(w := _words(r[1])) >= SHORTEST]
    keys, items = [r[0] for r in rows], [r[1] for r in rows]
    body = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def schema(columns: str) -> T.StructType:
        return T.StructType([T.StructField("doc", docs.schema[key].dataType), *T._parse_datatype_string(columns)])

    terms = _telling_terms(items)
    hits = body.mapInArrow(partial(_hits, terms=terms), schema("text_key long, places array<int>, terms array<int>"))
    hits = materialize(hits, "benchmark-terms")
    total = max(1, docs.count())
    held = hits.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().collect()
    documents = np.zeros(len(terms))
    for term, n in held:
        documents[term] = n
    numbers = [np.array(sorted({terms[w] for w in words if w in terms})) for words in items]
    rare = documents <= COMMON * total
    for own in numbers:
        rare[own[np.argsort(documents[own], kind="stable")[:LEAST_TERMS]]] = True
    weights = np.where(rare, np.log(1 + total / np.maximum(documents, 1)), 0).astype(np.float32)

    candidates = spark.createDataFrame([], schema("text_key long, start int, item int"))
    for first in range(0, len(items), BLOCK):
        own = numbers[first : first + BLOCK]
        basis = _basis(hits, own, weights)
        latent = _project(own, weights[:, None] * basis)
        search = partial(_search, weights=weights, basis=basis, latent=latent, first=first)
        candidates = candidates.unionByName(hits.mapInArrow(search, candidates.schema))
    candidates = candidates.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text")).agg(
        F.collect_set(F.struct("start", "item")).alias("candidates")
    )
    candidates = materialize(candidates, "benchmark-candidates")
    if candidates.count() <= MOST_SENT:
        candidates = F.broadcast(candidates)
    same = body["doc"].eqNullSafe(F.col("_doc")) & (body["text_key"] == F.col("_text"))
    near = body.join(candidates, same).select("doc", "text_key", "text", "candidates")
    found = near.mapInArrow(partial(_verify, items=items), schema("text_key long, item int, share double"))
    if few := tuple((i, _spaced(words)) for i, words in enumerate(items) if len(set(words)) <= FEW_WORDS):
        found = found.unionByName(body.mapInArrow(partial(_search_exactly, items=few), found.schema))
    name = T.StructField(item_key, benchmark.schema[item_key].dataType)
    names = spark.createDataFrame(list(enumerate(keys)), T.StructType([T.StructField("item", T.IntegerType()), name]))
    return found.join(F.broadcast(names), "item")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Other
    texts under the same key, or without a key, stay."""
    found = _leaks(docs, benchmark, key, text, "item_id").select(F.col("doc").alias("_doc"), F.col("text_key").alias("_text"))
    found = materialize(found.distinct(), "leaks")
    leaked = F.broadcast(found) if found.count() <= MOST_SENT else found
    same = docs[key].eqNullSafe(leaked["_doc"]) & (F.xxhash64(docs[text]) == leaked["_text"])
    return docs.join(leaked, same, "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
