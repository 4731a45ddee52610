"""Snapshot scans.

A snapshot table is read in full.  Each row keeps its source position
``_pos`` (file path, row index within the file), which defines source order
for first-wins and last-wins rules without any sort or single-task step.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.specs import TABLES

log = logging.getLogger(__name__)

POSITION = "_pos"
POSITION_TYPE = "struct<file:string,row:bigint>"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_position(df: DataFrame) -> DataFrame:
    return df.withColumn(
        POSITION,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def declared_schema(name: str) -> T.StructType:
    spec = TABLES[name]
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(t), True) for c, t in spec.snapshot]
    )


def _empty(spark: SparkSession, name: str) -> DataFrame:
    schema = declared_schema(name).add(
        POSITION, T._parse_datatype_string(POSITION_TYPE), True
    )
    return spark.createDataFrame([], schema)


class SnapshotScan:
    """Reads the tables of one snapshot folder and records absent ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.absent: list[str] = []

    def raw(self, name: str) -> DataFrame:
        """The table as stored: declared columns present in the source, values
        untouched, plus the source position.  A missing table gives zero rows
        and is recorded in ``absent``."""
        try:
            df = self.spark.read.parquet(table_path(self.root, name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            log.warning("snapshot table %s is absent under %s", name, self.root)
            if name not in self.absent:
                self.absent.append(name)
            return _empty(self.spark, name)
        present = set(df.columns)
        cols = [c for c, _ in TABLES[name].snapshot if c in present]
        return with_position(df).select(*cols, POSITION)

    def full(self, name: str) -> DataFrame:
        """All declared columns in declared types; columns the source lacks
        are NULL."""
        df = self.raw(name)
        cols = [
            F.col(c).try_cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in TABLES[name].snapshot
        ]
        return df.select(*cols)

    def absent_report(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(n,) for n in self.absent], "tbl string"
        )


def scan_snapshot(spark: SparkSession, root: str, name: str = "film_work") -> DataFrame:
    """Every stored row of one snapshot table with its declared columns."""
    return SnapshotScan(spark, root).full(name)
