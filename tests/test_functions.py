"""Stemmers, identifier rules and tokens on fixed vectors."""

import pytest
from pyspark.sql import functions as F

from filmstack.functions.ids import canonical_uuid
from filmstack.functions.text import (
    ENGLISH_STOP_WORDS,
    RUSSIAN_STOP_WORDS,
    analyze_word_tokens,
    strip_possessive_word,
    tokens,
)


def test_stop_lists():
    assert len(ENGLISH_STOP_WORDS) == 33
    assert {"и", "в", "не", "что", "он"} <= set(RUSSIAN_STOP_WORDS)
    assert len(set(RUSSIAN_STOP_WORDS)) == len(RUSSIAN_STOP_WORDS)


def test_possessive():
    assert strip_possessive_word("pilot's") == "pilot"
    assert strip_possessive_word("pilot’s") == "pilot"
    assert strip_possessive_word("boss") == "boss"


def test_chain_order_keeps_apostrophe():
    # Porter runs before the possessive strip, so the apostrophe survives.
    assert analyze_word_tokens(["pilot's", "the", "war", "и", "мир", "war"]) == ["pilot'", "war", "мир", "war"]


def test_tokens(spark):
    df = spark.createDataFrame([("Lucas's Sci-Fi R2D2 8.5 Звёздные войны",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["lucas's", "sci", "fi", "r2d2", "8.5", "звёздные", "войны"], [], []]


def test_canonical_uuid(spark):
    good = "0f8fad5b-d9cb-469f-a165-70867728950e"
    cases = [
        (good, good),
        (good.upper(), good),
        ("{" + good + "}", good),
        (good.replace("-", ""), good),
        ("urn:uuid:" + good, good),
        ("{urn:uuid:" + good.upper() + "}", good),
        (" " + good, None),
        (good + "x", None),
        (good[:-1], None),
        ("n/a", None),
        ("", None),
        (good + "\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(canonical_uuid(F.col("raw"))).collect()]
    assert got == [e for _, e in cases]
    # Idempotent.
    again = df.select(canonical_uuid(canonical_uuid(F.col("raw")))).collect()
    assert [r[0] for r in again] == [e for _, e in cases]
