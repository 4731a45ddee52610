"""Token totals that are kept up to date by signed changes.

Totals per source, language and tokenizer version are sums, so a change of the
corpus needs only its own rows: an insert adds a document's tokens, a delete
subtracts them, and a revised count does both.  Every batch of changes is
summed first and stored as one small table under its batch id.  The totals are
the sum over all stored batches.  Committing a batch id again replaces nothing
and adds nothing, so a job that failed half way can simply run again.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.llm.byte_pairs import byte_pairs
from filmstack.llm.common import append_struct, free_name, read_table
from filmstack.llm.token_files import tokenizer_file, word_ids
from filmstack.session import materialize, work_area

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]


def _count(texts: list[str | None], model_file: str) -> list[dict]:
    if model_file.endswith(".tiktoken"):
        coder = byte_pairs(model_file)
        return [{"tokens": len(coder.encode(t or "")) // 4} for t in texts]
    words = word_ids(model_file)
    return [{"tokens": len(words.text(t)) // words.width} for t in texts]


def count_tokens(docs: DataFrame, model_file: str, version: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the number of token ids of the text (null: 0),
    and ``tokenizer``, the version that counted them.  Columns of these names
    are replaced."""
    docs = docs.drop("tokens", "tokenizer")
    made = free_name(docs, "counted")
    counted = append_struct(docs, made, "tokens long", text, partial(_count, model_file=model_file))
    return counted.select(*docs.columns, F.col(f"{made}.tokens").alias("tokens"), F.lit(version).alias("tokenizer"))


def inserts(counted: DataFrame) -> DataFrame:
    return counted.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deletes(counted: DataFrame) -> DataFrame:
    return counted.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of ``before`` by those of ``after``,
    also where source, language or tokenizer version changed."""
    return deletes(before).unionByName(inserts(after))


class TokenTotals:
    """Totals in ``folder``; any number of them may be read while one job
    commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def _ended(self) -> DataFrame:
        """A batch counts once its name stands here, after its sums."""
        return self._read("ended", "batch string").distinct()

    def committed(self, batch_id: str) -> bool:
        return not self._ended().where(F.col("batch") == _name(batch_id)).isEmpty()

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Stores the sums of ``changes``; False if the batch was there
        already.  Null sources and languages are groups of their own.  What an
        earlier attempt left unfinished is overwritten."""
        if self.committed(batch_id):
            return False
        sums, name = changes.groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in SUMS]), _name(batch_id)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/sums/batch={name}")
        self.spark.createDataFrame([(name,)], "batch string").coalesce(1).write.mode("append").parquet(f"{self.folder}/ended")
        return True

    def totals(self) -> DataFrame:
        """Current totals, without groups that have no documents left.  Before
        the first commit there are none.  Unfinished batches don't count."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long, batch string"
        batches = self._read("sums", schema).join(F.broadcast(self._ended()), "batch", "left_semi")
        sums = batches.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def _name(batch_id: str) -> str:
    """A partition name for any id; the letter keeps it a text."""
    return "b" + hashlib.sha256(batch_id.encode()).hexdigest()[:32]


def extra_copies(counted: DataFrame, key: str, digest: str) -> DataFrame:
    """The rows whose text an earlier row (by ``key``) holds already.  The first
    key of each text comes from an aggregation, so a text with very many copies
    is no burden for one task.  Rows without a key count as later ones."""
    firsts = counted.groupBy(F.col(digest).alias("_digest")).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
    firsts = firsts.where(F.col("_n") > 1)
    repeated = counted.join(firsts, counted[digest] == firsts["_digest"])
    return repeated.where(~F.coalesce(F.col(key) == F.col("_first"), F.lit(False))).drop("_digest", "_first", "_n")


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents after each of three batches, which the
    column ``after`` names: the load of the whole table, its revision by a
    second tokenizer version, and the removal of texts that an earlier document
    holds already."""
    docs = read_table(spark, root, "documents")
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))

    def count(model: str, version: str) -> DataFrame:
        counted = count_tokens(docs, tokenizer_file(model), version)
        return materialize(counted.select("doc_id", "digest", *GROUP, "tokens"), "token-counts")

    before, now = count("word_bpe_49k.json", "word-bpe-49k"), count("byte_bpe_multi_50k.tiktoken", "byte-bpe-multi-50k")
    totals, states = TokenTotals(spark, work_area(spark, "token-totals")), []
    for batch, changes in (
        ("load", inserts(before)),
        ("new tokenizer", revisions(before, now)),
        ("drop copies", deletes(extra_copies(now, "doc_id", "digest"))),
    ):
        totals.commit(batch, changes)
        states.append(materialize(totals.totals().select(F.lit(batch).alias("after"), "*"), "token-states"))
    return reduce(DataFrame.unionByName, states)
