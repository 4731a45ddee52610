"""Search analysis over document tables.

The chain for every text value is: tokenize (lower case, Unicode word
pattern), English stop words, Porter stem, possessive strip, Russian stop
words, Russian stem.  Tokens and stop words stay in the JVM; the stems run in
one Arrow-batched pass.  Postings count each term per document and field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstack.functions.text import (
    ENGLISH_STOP_WORDS,
    RUSSIAN_STOP_WORDS,
    analyze_token_udf,
    analyzed_terms,
    porter_stem_udf,
    russian_stem_udf,
    strip_possessive,
    tokens,
    without_stop_words,
)
from filmstack.session import materialize
from filmstack.specs import DOCUMENTS

FILM_TEXT_FIELDS = ("title", "description")
#: Documents whose terms one task counts, which bounds its memory.
COUNTED_TOGETHER = 10_000


def tokenize_fields(df: DataFrame, fields=FILM_TEXT_FIELDS) -> DataFrame:
    """id, field, pos, token for every token of the named text columns, in
    one pass over ``df``."""
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return (
        df.select("id", F.inline(values))
        .select("id", "field", F.posexplode(tokens(F.col("value"))).alias("pos", "token"))
    )


def remove_stopwords(tokenized: DataFrame) -> DataFrame:
    stop = list(ENGLISH_STOP_WORDS) + list(RUSSIAN_STOP_WORDS)
    return tokenized.where(~F.col("token").isin(*stop))


def distinct_tokens(tokenized: DataFrame) -> DataFrame:
    return tokenized.select("token").distinct()


def stem_english(tokenized: DataFrame) -> DataFrame:
    return distinct_tokens(tokenized).select("token", porter_stem_udf("token").alias("stem"))


def stem_russian(tokenized: DataFrame) -> DataFrame:
    return distinct_tokens(tokenized).select("token", russian_stem_udf("token").alias("stem"))


def possessive_stripped(tokenized: DataFrame) -> DataFrame:
    return distinct_tokens(tokenized).select("token", strip_possessive(F.col("token")).alias("stripped"))


def _field_entries(docs: DataFrame, field: str):
    """An array of (field, value) structs for one searchable field."""
    def entry(value):
        return F.struct(F.lit(field).alias("field"), value.alias("value"))

    top = field.split(".")[0]
    dtype = dict(docs.dtypes)[top]
    if "." in field:
        attr = field.split(".")[1]
        return F.transform(F.coalesce(F.col(top), F.array()), lambda o: entry(o[attr]))
    if dtype.startswith("array"):
        return F.transform(F.coalesce(F.col(top), F.array()), entry)
    return F.array(entry(F.col(field)))


def postings(collections: dict[str, DataFrame]) -> DataFrame:
    """collection, id, field, term, tf over every text field of the given
    document collections.

    Each collection is read once: all field values are tokenised together in
    the JVM and English stop words dropped.  The words of each document are
    written once; their distinct vocabulary goes through the Python stemming
    chain (one call per distinct token, however often it occurs) and is joined
    back.  Whole documents are shuffled, not their single tokens, so terms are
    counted where the document lies."""
    parts = []
    for name, docs in collections.items():
        entries = F.flatten(F.array(*[_field_entries(docs, f) for f in DOCUMENTS[name].text_fields]))
        texts = F.transform(entries, lambda e: F.struct(e["field"].alias("field"), _words(e["value"]).alias("words")))
        parts.append(docs.select(F.lit(name).alias("collection"), "id", F.filter(texts, lambda t: t["words"] != "").alias("texts")))
    texts = materialize(reduce(DataFrame.unionByName, parts), "tokens")
    # Written before use: a filter on the stemmed term must not be pushed
    # below the distinct step, or the stemmer would run per occurrence.
    vocabulary = materialize(
        _split(texts).select("token").distinct().select("token", analyze_token_udf("token").alias("term")),
        "vocabulary",
    ).where(F.col("term").isNotNull())
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-texts.count() // COUNTED_TOGETHER))
    return (
        _split(texts.repartition(tasks, "collection", "id"))
        .join(vocabulary, "token")
        .groupBy("collection", "id", "field", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def _words(text: Column) -> Column:
    """Tokens without English stop words in one string; no token holds a space."""
    return F.array_join(without_stop_words(tokens(text), ENGLISH_STOP_WORDS), " ")


def _split(texts: DataFrame) -> DataFrame:
    """collection, id, field, token for every token of ``texts``."""
    return texts.select("collection", "id", F.inline("texts")).select(
        "collection", "id", "field", F.explode(F.split("words", " ")).alias("token")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per query_id (rows sharing a query_id are copies)."""
    return requests.dropDuplicates(["query_id"])


def analyze_queries(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select("query_id", analyzed_terms(F.col("text")).alias("terms"))


def document_frequency(post: DataFrame) -> DataFrame:
    return post.groupBy("collection", "field", "term").agg(F.count(F.lit(1)).alias("df"))


def vocabulary_size(post: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct terms per collection and field (HyperLogLog++)."""
    return post.groupBy("collection", "field").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("terms")
    )


def term_demand(requests: DataFrame, post: DataFrame) -> DataFrame:
    """collection, term, requests, documents for every term that a request
    names.  Requests with one text are counted before they are analysed."""
    texts = distinct_requests(requests).groupBy("collection", "text").agg(F.count(F.lit(1)).alias("n"))
    terms = texts.select("collection", "n", F.explode(F.array_distinct(analyzed_terms(F.col("text")))).alias("term"))
    asked = terms.groupBy("collection", "term").agg(F.sum("n").alias("requests"))
    held = post.groupBy("collection", "term").agg(F.countDistinct("id").alias("documents"))
    return asked.join(held, ["collection", "term"], "left").select(
        "collection", "term", "requests", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")
    )
