"""Stored catalogue tables.

A stored table is a folder of Parquet files partitioned by ``load_id``.
Each load writes only its own partition, with overwrite, so replaying a load
replaces its rows instead of duplicating them, and readers of earlier loads
are never disturbed.  Readers that check "already stored" exclude the
current load's partition, which keeps a replay's decisions identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.specs import TABLES

LOAD = "load_id"


def stored_schema(table: str) -> T.StructType:
    fields = [T.StructField(c, T._parse_datatype_string(t), True) for c, t in TABLES[table].stored]
    return T.StructType(fields + [T.StructField(LOAD, T.StringType(), True)])


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure_tables(self) -> None:
        """Create every missing table empty; existing data is kept."""
        for table in TABLES:
            empty = self.spark.createDataFrame([], stored_schema(table))
            empty.write.mode("ignore").partitionBy(LOAD).parquet(self.path(table))

    def read(self, table: str, columns: list[str] | None = None,
             exclude_load: str | None = None) -> DataFrame:
        df = self.spark.read.schema(stored_schema(table)).parquet(self.path(table))
        if exclude_load is not None:
            df = df.where(F.col(LOAD) != exclude_load)
        return df.select(*columns) if columns else df

    def write_load(self, table: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Write one load's rows of ``table`` and return them as read back."""
        cols = [c for c, _ in TABLES[table].stored]
        target = f"{self.path(table)}/{LOAD}={load_id}"
        rows.select(*cols).write.mode("overwrite").parquet(target)
        return self.read(table).where(F.col(LOAD) == load_id)

    def write_side(self, name: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Write a side table (quarantine, report) for one load."""
        target = f"{self.root}/_{name}/{LOAD}={load_id}"
        rows.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def read_side(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_{name}")
