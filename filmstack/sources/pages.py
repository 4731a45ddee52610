"""Pages of a change set that cost the same however deep they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstack.functions.ranking import global_rank
from filmstack.operators.changes import PAGE_SIZE, change_order

#: Most rows of a file, so that a page reads little more than itself.
FILE_ROWS = 1_000_000


class ChangePages:
    """Changes (id, modified), oldest first, stored with their ranks.

    Every file holds consecutive ranks and a page is a range of them, so the scan
    skips all files but one or two."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, changed: DataFrame) -> ChangePages:
        ranked = global_rank(changed.select("id", "modified"), change_order()).select("rank", "id", "modified")
        ranked = ranked.repartitionByRange("rank").sortWithinPartitions("rank")
        ranked.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(self.path)
        return self

    def _ranked(self) -> DataFrame:
        return self.spark.read.schema("rank bigint, id string, modified timestamp").parquet(self.path)

    def count(self, size: int = PAGE_SIZE) -> int:
        """The number of pages."""
        return -(-self._ranked().count() // size)

    def page(self, number: int, size: int = PAGE_SIZE) -> DataFrame:
        """rank, id, modified and the latest ``modified`` of page ``number``, from 0.
        Pages past the end are empty."""
        rows = self._ranked().where((F.col("rank") > number * size) & (F.col("rank") <= (number + 1) * size))
        return rows.withColumn("page_max", F.max("modified").over(Window.partitionBy()))
