"""Quality rules from tokenizer fertility.

A public vocabulary that was made for natural text breaks junk into many
pieces.  For every document a SentencePiece model with byte fallback gives the
characters per piece, the share of pieces that stand for single bytes, and the
entropy of the pieces relative to the largest that their number allows.  Each
language has its own band for each measure: the median over all documents that
pass the base rules, plus or minus a multiple of the interquartile range.  Short
texts get wider bands, since their averages scatter more.  Documents outside
any band are rejected.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.llm.common import append_struct, free_name, read_table, sendable, worker_table
from filmstack.llm.token_files import tokenizer_file
from filmstack.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Half the width of a band in interquartile ranges, for long texts.
BAND_WIDTH = 3.0
#: A text of this many words gets a band wider by the square root of 2.
SCATTER_WORDS = 200
#: Bands of up to this many languages go to every executor.
MOST_LANGUAGES = 100_000
#: Least half width of each measure's band.
LEAST_WIDTH = {"chars_per_piece": 0.1, "byte_share": 0.05, "relative_entropy": 0.1}
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    "chars_per_piece double, byte_share double, relative_entropy double"
)


class Pieces(dict):
    """Piece ids of words as 16- or 32-bit integers in bytes, kept up to
    ``most`` entries."""

    def __init__(self, model_file: str, most: int = 300_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.kind = "<u2" if len(self.model) <= 1 << 16 else "<u4"
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])
        self.most = most

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encodes the words that are not kept yet in one call.  Returns those
        that there is no room for."""
        new = [w for w in words if w not in self]
        ids = self.model.encode([w.decode() for w in new], num_threads=1)
        made = dict(zip(new, (np.array(i, self.kind).tobytes() for i in ids), strict=True))
        if len(self) + len(made) <= self.most:
            self.update(made)
            return {}
        return made


pieces = partial(worker_table, Pieces)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    windows = (codes[:-2] * mix + codes[1:-1]) * mix + codes[2:]
    _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    again = sizes[group] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _measure(texts: list[str | None], model_file: str) -> list[dict]:
    table, rows = pieces(model_file), []
    for start in range(0, len(texts), 256):  # bounds the words held at once
        part = [(t or "").encode() for t in texts[start : start + 256]]
        split = [t.split() for t in part]
        rare = table.learn(set(chain.from_iterable(split)))
        for text, words in zip(part, split, strict=True):
            coded = [rare[w] if w in rare else table[w] for w in words] if rare else map(table.__getitem__, words)
            ids = np.frombuffer(b"".join(coded), table.kind)
            inner = text.translate(None, _SPACES)
            row = {
                "n_words": len(words),
                "word_chars": len(inner.decode()),
                "n_symbols": len(inner) - len(inner.translate(None, _SYMBOLS)),
                "n_dup_lines": _repeated_lines(text),
                "n_repeat_words": _repeated_words(words),
            }
            if len(ids):
                counts = np.bincount(ids)
                share = counts[counts > 0] / len(ids)
                row |= {
                    "chars_per_piece": row["word_chars"] / len(ids),
                    "byte_share": float(counts[table.is_byte[: len(counts)]].sum() / len(ids)),
                    "relative_entropy": float(-(share * np.log2(share)).sum() / max(1.0, np.log2(len(ids)))),
                }
            rows.append(row)
    return rows


def rate_documents(
    docs: DataFrame, model_file: str, lang: str = "lang", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with a struct column ``quality`` (or ``quality_`` if that name
    is taken): the counts behind the base rules, the three measures,
    ``base_failed`` and ``kept``.

    Base rules reject texts under 50 words and those with over half of their
    words in repeated 3-word windows.  A null or empty text has no words and
    fails them.  A null language is a language of its own.  Where no document
    of a language passes the base rules, there are no bands and none is kept.
    The measured rows are written once, without the text unless ``keep_text``,
    and read for the bands and the result."""
    name = free_name(docs, "quality")
    measured = append_struct(docs, name, _MEASURES, text, partial(_measure, model_file=model_file))
    words, again = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * words)
    measured = measured.withColumn(name, F.col(name).withField("base_failed", failed))
    measured = materialize(measured if keep_text else measured.drop(text), "fertility")
    columns = [c for c in measured.columns if c != name]

    key = free_name(docs, "band_lang")
    quartiles = [
        F.percentile_approx(f"{name}.{m}", [0.25, 0.5, 0.75], 10_000).alias(f"_{m}") for m in LEAST_WIDTH
    ]
    bands = (
        measured.where(~F.col(f"{name}.base_failed"))
        .groupBy(F.coalesce(F.col(lang), F.lit("")).alias(key))
        .agg(*quartiles)
        .select(key, F.struct(*[f"_{m}" for m in LEAST_WIDTH]).alias(f"{key}_"))
    )
    # Sent out, so that a language with most of the documents is not one task's.
    bands = sendable(materialize(bands, "fertility-bands"), MOST_LANGUAGES)
    scatter = F.sqrt(1 + F.lit(SCATTER_WORDS) / words)
    inside = F.lit(True)
    for m, least in LEAST_WIDTH.items():
        low, middle, high = (F.col(f"{key}_._{m}")[i] for i in range(3))
        off = F.abs(F.col(f"{name}.{m}") - middle)
        inside &= off <= F.greatest(BAND_WIDTH * (high - low) * scatter, F.lit(least))
    kept = ~F.col(f"{name}.base_failed") & F.coalesce(inside, F.lit(False))
    return (
        measured.join(bands, F.coalesce(measured[lang], F.lit("")) == bands[key], "left")
        .withColumn(name, F.col(name).withField("kept", kept))
        .select(*[measured[c] for c in columns], name)
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, measures and verdicts of all documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    return rate_documents(docs, model, keep_text=False).select("doc_id", "lang", "quality.*")


def keep_good(docs: DataFrame, model_file: str, lang: str = "lang", text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their own columns.

    Language and text decide alone, so the rejected ones are taken out by a hash
    of both, and texts are neither written nor shuffled on the way."""
    key = F.xxhash64(F.coalesce(F.col(lang), F.lit("")), F.col(text))
    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), key.alias("text_key"))
    rated = rate_documents(texts, model_file, keep_text=False)
    name = free_name(docs, "rejected")
    rejected = rated.where(~F.col("quality.kept")).select(F.col("text_key").alias(name)).distinct()
    return docs.join(sendable(materialize(rejected, "rejected-texts")), key == F.col(name), "left_anti")
