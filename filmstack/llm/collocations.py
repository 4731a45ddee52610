"""Mining phrases whose words occur together more often than by chance.

A sample of the documents proposes the frequent phrases, level by level.  One
pass over all documents then counts what was proposed and its negative border:
every phrase in the text whose first and last words, taken one off at either end,
are proposed, but which is not proposed itself.  If a phrase of the border turns
out frequent, the sample missed it, and a further pass counts the phrases that
become possible with it, until no pass finds anything new.  So the sample decides
how many passes are needed, not what is found.

These passes count hashes.  Phrases that share one can only seem too frequent,
never too rare, so a last pass over all documents counts what is left by its text.
Sets of phrases travel to the tasks as bitmaps of fixed size; phrases that share a
bit cost needless counting and change no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstack.llm.common import read_table
from filmstack.session import materialize, ship_package

MOST_WORDS, LEAST_COUNT, TOP = 5, 100, 2_000
#: Share of the documents in the sample, and how far below its share of
#: ``LEAST_COUNT`` a phrase may lie there and still be proposed.
SAMPLE, SLACK = 0.1, 0.4
#: Bits of the map of proposed phrases (8 MB).
BITS = 1 << 26
#: Bytes of text that a task counts at once.
CHUNK = 4 << 20
#: Phrases that a task adds up before it hands them on.
HELD = 500_000
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bits of a hash that are shuffled, and those that number its place in a bitmap.
_KEY, _PLACE = 48, BITS.bit_length() - 1
_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, and one mark for all characters that end a piece.
_PLAIN = bytes(ord(".") if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - _PLACE)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Words:
    """The words of some texts of one language; "." ends a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang, self.words = lang, b" . ".join(texts).split()
        table: dict[bytes, int] = defaultdict(count().__next__)
        mark = table[b"."]
        self.ids = np.fromiter(map(table.__getitem__, self.words), np.int64, len(self.words))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, table), np.uint64, len(table))[self.ids]
        self.starts, self.different = np.flatnonzero(self.ids != mark), len(table)

    def phrases(self, most: int, known: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, places and hashes of the phrases that ``known`` leads to, by ends
        that it holds, and ``before`` did not."""
        seed = np.uint64(xxhash.xxh3_64_intdigest(self.lang))
        at, sums = self.starts, self.hashes[self.starts]
        new = np.full(len(at), before is None)
        for size in range(1, most + 1):
            keys = (sums ^ seed) * _MIX
            keys = (keys ^ (keys >> np.uint64(31))) * _STEP
            yield size, at[new], keys[new]
            held = _held(known, keys)
            at, sums, keys, fresh = at[held], sums[held], keys[held], new[held]
            pairs = np.flatnonzero(np.diff(at) == 1)
            new = np.full(len(pairs), True)
            if before is not None:
                # A phrase that shares a bit with one in ``before`` may never have been reached.
                old = _held(before, keys) & ~fresh
                new = ~(old[pairs] & old[pairs + 1])
            at = at[pairs]
            sums = sums[pairs] * _STEP + self.hashes[at + size]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            plain = text.as_py().encode().translate(_PLAIN).replace(b".", b" . ")
            waiting.setdefault(lang.as_py(), []).append(plain)
            size += len(plain)
            if size >= CHUNK:
                yield from map(_Words, waiting, waiting.values())
                waiting, size = {}, 0
    yield from map(_Words, waiting, waiting.values())


def _count_hashes(
    batches: Iterator[pa.RecordBatch], sizes: range, known: Broadcast, before: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        found = [keys for size, _, keys in part.phrases(sizes.stop - 1, known.value, before and before.value) if size in sizes]
        keys, sums = np.unique(np.concatenate(found) >> np.uint64(64 - _KEY), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(sums.astype(np.int32))], names=["key", "n"])


def _count_texts(batches: Iterator[pa.RecordBatch], most: int, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, int], Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, size), sums in held.items():
            text = pa.array(sums, pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(text), pa.string()), pa.array([size] * len(text), pa.int32()), text, pa.array(sums.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "count"])
        held.clear()

    for part in _parts(batches):
        held[part.lang, 0][b""] += len(part.starts)
        # The number of the phrase that starts at each place, one word shorter.
        shorter = np.zeros(len(part.ids), np.int64)
        for size, at, keys in part.phrases(most, frequent.value, None):
            at = at[_held(frequent.value, keys)]
            pairs = shorter[at] * part.different + part.ids[at + size - 1]
            _, first, shorter[at], sums = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            phrases = (b" ".join(part.words[i : i + size]) for i in at[first].tolist())
            held[part.lang, size].update(dict(zip(phrases, sums.tolist(), strict=True)))
        if sum(map(len, held.values())) > HELD:
            yield from flush()
    yield from flush()


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The bits of ``hashes``; Spark builds the map in parts of 4 KB."""
    # Spark's maps start at 1.
    bit = hashes.select((F.shiftright("key", _KEY - _PLACE) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    whole = np.zeros((BITS // 8 // 4096, 4096), np.uint8)
    for row in parts.toLocalIterator():
        whole[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def phrase_counts(
    docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = MOST_WORDS, least: int = LEAST_COUNT, seed: int = 3
) -> DataFrame:
    """lang, words, phrase, count of every phrase of up to ``most_words`` words
    that occurs at least ``least`` times in its language, and one row with no
    words for the number of all words of each language."""
    ship_package(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast
    filled = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.col("text").isNotNull())

    def frequent(rows: DataFrame, sizes: range, fewest: float, known: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        work = partial(_count_hashes, sizes=sizes, known=send(known), before=None if before is None else send(before))
        sums = rows.mapInArrow(work, "key long, n int").groupBy("key").agg(F.sum("n").alias("n"))
        return _bitmap(sums.where(F.col("n") >= fewest))

    sample = materialize(filled.sample(SAMPLE, seed), "phrase-sample")
    known = np.zeros(BITS // 8, np.uint8)
    for size in range(1, most_words):
        proposed = frequent(sample, range(size, size + 1), max(2, SLACK * SAMPLE * least), known)
        if not proposed.any():
            break
        known |= proposed
    found = frequent(filled, range(1, most_words + 1), least, known)
    while (found & ~known).any():
        known, before = known | found, known
        found |= frequent(filled, range(2, most_words + 1), least, known, before)
    counts = filled.mapInArrow(partial(_count_texts, most=most_words, frequent=send(found)), "lang string, words int, phrase string, count long")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= least) | (F.col("words") == 0))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = MOST_WORDS, least: int = LEAST_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by score, with rank, count ``a``,
    counts ``l`` and ``r`` of the two parts at the cut that scores lowest, and
    the number ``n`` of words in the language.

    The score is 1000 a n / (l r), rounded down: how much more often the parts
    meet than by chance.  A phrase inside a longer one that is as frequent is left
    out.  Texts are compared in lower case; phrases never cross punctuation or
    line ends.  Rows without a language count as ``und``; null and empty texts hold
    nothing; repeated rows count each."""
    counts = materialize(phrase_counts(docs, text, lang, most_words, least), "phrases")
    phrases = counts.where("words > 0").select("lang", "words", "phrase", "count")
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    found = phrases.where("words > 1")

    # A phrase that a longer one covers is covered by one with one word more.
    word = F.split("phrase", " ")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(word, start, length), " ")

    size = F.col("words")
    ends = F.array(part(1, size - 1), part(2, size - 1))
    covered = found.where("words > 2").select("lang", "count", F.explode(ends).alias("phrase"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    found = found.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("count")))

    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), part(1, k).alias("first"), part(k + 1, size - k).alias("rest")))
    cut = found.select("lang", "phrase", F.col("count").alias("a"), F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for name, column in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(column)), ["lang", name])
    cut = cut.join(totals, "lang")
    # Products may pass 64 bits.
    wide = {c: f"cast({c} as decimal(18, 0))" for c in "alrn"}
    score = F.expr(f"{wide['a']} * {wide['n']} * 1000 div ({wide['l']} * {wide['r']})")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "n", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_table(spark, root, "documents"))
