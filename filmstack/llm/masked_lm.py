"""Scoring texts with a masked language model.

Every word is predicted from the words on both of its sides, and the sum of the
log-probabilities (the pseudo-log-likelihood) scores the text.  Frequent words
are tokens of their own.  Others share tokens by their last letters; each then has the share of
its token that its own count gives it, so junk with familiar endings scores low.  A
token is a pair of two small classes, predicted one after the other, so no step
needs the whole vocabulary.

The words of all documents are counted by Spark.  Training runs beside the
data: from a common start, which predicts classes by their frequency, every
task trains a network on every word of its documents, and the networks are
averaged.  Scores therefore differ slightly with the partitions of the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.llm.common import append_struct, free_name, read_table, worker_table
from filmstack.session import materialize, ship_package

#: Classes of each kind; tokens are all pairs.
CLASSES = 64
#: Tokens for frequent words; the rest are for endings.
FREQUENT = CLASSES * CLASSES // 2
TOKENS = 2 * FREQUENT
WINDOW, WIDTH = 2, 32
OFFSETS = (*range(-WINDOW, 0), *range(1, WINDOW + 1))
RATE = 0.5
#: Least and most places per gradient step.
STEP, MOST = 1024, 8192
#: Networks that one task averages.
AVERAGED = 32
_SPACES = r"[ \t\n\x0B\f\r]+"


#: Counts of rare words are kept by a hash of the word, in steps of an eighth power
#: of two (4 MB).
RARE, FINE = 1 << 22, 8
#: What a rare word counts besides its occurrences, so that new words have a share.
RESERVE = 0.1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The most frequent words in lower case, the counts of all tokens, and the
    counts of rare words as steps."""

    top: tuple[str, ...]
    counts: np.ndarray
    rare: np.ndarray

    def share(self, codes: np.ndarray) -> np.ndarray:
        """Log-probabilities of words, given their tokens."""
        token, bucket = codes % TOKENS, codes // TOKENS - 1
        held = np.exp2(self.rare[bucket] / FINE) - 1 + RESERVE
        return np.where(bucket < 0, 0.0, np.log(np.minimum(1.0, held / (self.counts[token] + RESERVE))))


def vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Counts of all words of the documents."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), _SPACES)).alias("word")).where("word != ''")
    counts = materialize(words.groupBy("word").count(), "word-counts")
    top = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()]
    ending = F.crc32(F.right("word", F.lit(3)).cast("binary")) % FREQUENT + FREQUENT
    known = docs.sparkSession.createDataFrame([(w, i) for i, w in enumerate(top)], "word string, token long")
    counts, number = counts.join(F.broadcast(known), "word", "left"), F.coalesce("token", ending)
    sums = np.ones(TOKENS)
    for r in counts.groupBy(number.alias("token")).agg(F.sum("count").alias("n")).collect():
        sums[r["token"]] += r["n"]
    bucket = (F.crc32(F.col("word").cast("binary")) % RARE).cast("int").alias("bucket")
    steps = F.least(F.lit(255), F.round(FINE * F.log2(F.sum("count") + 1))).cast("short").alias("steps")
    held = counts.where("token IS NULL").groupBy(bucket).agg(steps).toArrow()
    rare = np.zeros(RARE, np.uint8)
    rare[held.column("bucket").to_numpy()] = held.column("steps").to_numpy()
    return Vocabulary(tuple(top), sums, rare)


class Tokens(dict):
    """Codes of words as spelled: the token number and, for rare words, TOKENS
    times the number of their count, from 1."""

    def __init__(self, top: tuple[str, ...], most: int = 300_000):
        self.top, self.most = {w: i for i, w in enumerate(top)}, most

    def __missing__(self, word: bytes) -> int:
        text = word.decode().lower()
        number = self.top.get(text)
        if number is None:
            number = zlib.crc32(text[-3:].encode()) % FREQUENT + FREQUENT
            number += (zlib.crc32(text.encode()) % RARE + 1) * TOKENS
        if len(self) < self.most:
            self[word] = number
        return number

    def text(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


tokens = partial(worker_table, Tokens)


class Network:
    """Embeddings per side and distance, one hidden layer, two soft-maxes."""

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        parts = []
        for shape in self.shapes():
            size = int(np.prod(shape))
            parts.append(flat[at : at + size].reshape(shape))
            at += size
        self.words, self.first, self.first_bias, self.second, self.second_bias, self.given = parts

    @staticmethod
    def shapes() -> list[tuple[int, ...]]:
        # The last token stands outside the text.
        return [(2 * WINDOW, TOKENS + 1, WIDTH), (WIDTH, CLASSES), (CLASSES,), (WIDTH, CLASSES), (CLASSES,), (CLASSES, CLASSES)]

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 11) -> Network:
        random = np.random.default_rng(seed)
        net = cls(np.zeros(sum(int(np.prod(s)) for s in cls.shapes()), np.float32))
        for part in (net.words, net.first, net.second):
            part[:] = random.standard_normal(part.shape, np.float32) * 0.1
        grid = counts.reshape(CLASSES, CLASSES)
        net.first_bias[:] = np.log(grid.sum(axis=1))
        net.given[:] = np.log(grid)
        return net

    def forward(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer at the places ``at`` of ``ids``, the two classes there,
        and the powers whose shares are the probabilities of either class."""
        hidden = np.zeros((len(at), WIDTH), np.float32)
        for side, offset in enumerate(OFFSETS):
            hidden += self.words[side][ids[at + offset]]
        np.tanh(hidden, out=hidden)
        a, b = np.divmod(ids[at], CLASSES)
        one = _powers(hidden @ self.first + self.first_bias)
        two = _powers(hidden @ self.second + self.second_bias + self.given[a])
        return hidden, a, b, one, two

    def score(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        _, a, b, one, two = self.forward(ids, at)
        rows = np.arange(len(at))
        return np.log(one[rows, a] / one.sum(axis=1)) + np.log(two[rows, b] / two.sum(axis=1))

    def learn(self, ids: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One gradient step on a batch."""
        hidden, a, b, one, two = self.forward(ids, at)
        rows, step = np.arange(len(at)), rate / len(at)
        one /= -one.sum(axis=1, keepdims=True)
        two /= -two.sum(axis=1, keepdims=True)
        one[rows, a] += 1
        two[rows, b] += 1
        back = np.zeros((len(ids) + 2 * WINDOW, WIDTH), np.float32)
        back[at + WINDOW] = (one @ self.first.T + two @ self.second.T) * (1 - hidden**2)
        self.first += step * hidden.T @ one
        self.second += step * hidden.T @ two
        self.first_bias += step * one.sum(axis=0)
        self.second_bias += step * two.sum(axis=0)
        # All sides see the same words, only further on, so one order serves all.
        order = np.argsort(ids.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        held, order = ids[order[starts]], order + WINDOW
        # A rare word's step counts its own places only.
        pace = (rate * 0.1 / np.diff(np.r_[starts, len(order)]))[:, None].astype(np.float32)
        for side, offset in enumerate(OFFSETS):
            self.words[side][held] += pace * np.add.reduceat(back[order - offset], starts, axis=0)


def _powers(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    # No class is so unlikely that its logarithm is lost.
    np.maximum(x, -80, out=x)
    return np.exp(x, out=x)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all texts with edges around each, and the places of the
    words."""
    edge = np.full(WINDOW, TOKENS)
    ids = np.concatenate([edge, *(part for text in texts for part in (text % TOKENS, edge))])
    return ids, np.flatnonzero(ids != TOKENS)


def _train(batches: Iterator[pa.RecordBatch], top: tuple[str, ...], start: np.ndarray) -> Iterator[pa.RecordBatch]:
    table, net, part = tokens(top), Network(start.copy()), TaskContext.get().partitionId()
    waiting, size, seen = [], 0, 0

    def learn() -> int:
        ids, at = _joined(waiting)
        for places in np.array_split(at, -(-len(at) // MOST)) if len(at) else []:
            first, last = places[0] - WINDOW, places[-1] + WINDOW + 1
            net.learn(ids[first:last], places - first, RATE)
        waiting.clear()
        return len(at)

    for text in (t for batch in batches for t in batch.column(0)):
        waiting.append(table.text(text.as_py()))
        size += len(waiting[-1])
        if size >= STEP:
            seen, size = seen + learn(), 0
    seen += learn()
    if seen:
        yield pa.RecordBatch.from_pydict({"part": [part], "seen": [float(seen)], "net": pa.array([net.flat.tobytes()], pa.binary())})


def _average(table: pa.Table) -> pa.Table:
    total = seen = 0
    for row in range(table.num_rows):
        n = table.column("seen")[row].as_py()
        total = total + n * np.frombuffer(table.column("net")[row].as_py(), np.float32)
        seen += n
    part = min(table.column("part").to_pylist()) // AVERAGED
    return pa.table({"part": [part], "seen": [seen], "net": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())})


def train(docs: DataFrame, text: str = "text") -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and the parameters of the trained network."""
    ship_package(docs.sparkSession)
    words = vocabulary(docs, text)
    start, schema = Network.start(words.counts).flat, "part long, seen double, net binary"
    nets = materialize(docs.select(text).mapInArrow(partial(_train, top=words.top, start=start), schema), "networks")

    def average(table: pa.Table) -> pa.Table:
        return _average(table)

    while nets.count() > 1:
        group = F.floor(F.col("part") / AVERAGED).alias("group")
        nets = materialize(nets.groupBy(group).applyInArrow(average, schema), "networks")
    last = nets.first()
    return words, np.frombuffer(last["net"], np.float32) if last else start


def _score(texts: list[str | None], words: Vocabulary, flat: np.ndarray) -> list[dict]:
    table, net, rows = tokens(words.top), Network(flat), []
    for text in texts:
        codes = table.text(text)
        ids, at = _joined([codes])
        total = float(words.share(codes).sum())
        for i in range(0, len(at), 8192):
            total += float(net.score(ids, at[i : i + 8192]).sum(dtype=np.float64))
        rows.append({"n_words": len(codes), "log_likelihood": total, "per_word": total / len(codes) if len(codes) else None})
    return rows


def score_documents(docs: DataFrame, words: Vocabulary, flat: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``score`` (or ``score_`` if that name is
    taken): the number of words, the sum of their log-probabilities, and the
    mean, which is null for texts without words (null, empty or blank).  Every
    row is scored on its own, in full."""
    schema = "n_words long, log_likelihood double, per_word double"
    return append_struct(docs, free_name(docs, "score"), schema, text, partial(_score, words=words, flat=flat))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model trained on them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_documents(docs, *train(docs)).select("doc_id", "score.*")
