"""Document collections keyed by ``id``.

A collection is a folder of Parquet files partitioned by ``batch`` (a long
that grows with every write).  An upsert writes one batch partition with
overwrite, so a replayed batch replaces itself and never duplicates.  The
current collection is the latest version of each id, picked with a grouped
``max_by`` (map-side combined).  ``compact`` writes the current state to a
new folder; the old one stays readable until the caller switches over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.specs import DocumentSpec

BATCH = "batch"
#: True in a row that marks its id as removed, else null.
REMOVED = "_removed"


class Collection:
    def __init__(self, spark: SparkSession, path: str, spec: DocumentSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(f"struct<{self.spec.ddl}, {REMOVED}: boolean, {BATCH}: bigint>")

    def ensure(self) -> "Collection":
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").partitionBy(BATCH).parquet(self.path)
        return self

    def _history(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def versions(self) -> DataFrame:
        return self._history().where(F.col(REMOVED).isNull()).drop(REMOVED)

    def written_in(self, batch: int) -> DataFrame:
        """Documents that one batch wrote."""
        return self.versions().where(F.col(BATCH) == batch).drop(BATCH)

    def removed_in(self, batch: int) -> DataFrame:
        """Ids that one batch removed."""
        return self._history().where((F.col(BATCH) == batch) & F.col(REMOVED)).select("id")

    def upsert(self, docs: DataFrame, batch: int, removed: DataFrame | None = None) -> int:
        """Write ``docs`` as batch ``batch`` and mark the ids in ``removed``
        (column ``id``, none of them in ``docs``) as removed; returns the
        documents written."""
        rows = docs.select(*self.spec.names)
        if removed is not None:
            marks = removed.select("id", F.lit(True).alias(REMOVED))
            rows = rows.unionByName(marks, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch}")
        return self.versions().where(F.col(BATCH) == batch).count()

    def current(self) -> DataFrame:
        fields = [n for n in self.spec.names if n != "id"]
        return (
            self._history()
            .groupBy("id")
            .agg(F.max_by(F.struct(REMOVED, *fields), F.col(BATCH)).alias("_d"))
            .where(F.col(f"_d.{REMOVED}").isNull())
            .select("id", *[F.col(f"_d.{f}").alias(f) for f in fields])
        )

    def compact(self, new_path: str) -> "Collection":
        """The current documents, each stored once, as a new collection."""
        out = Collection(self.spark, new_path, self.spec)
        out.upsert(self.current(), 0)
        return out
