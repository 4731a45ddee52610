"""Bulk-index export: one JSON action per document, newline-delimited.

Each line carries ``_index``, ``_id`` and ``_source`` (the whole document).
NULL fields are written as ``null`` and empty lists as ``[]``, so a reader
can tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.specs import DocumentSpec


def bulk_index_lines(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    action = F.struct(
        F.lit(spec.collection).alias("_index"),
        F.col("id").alias("_id"),
        F.struct(*spec.names).alias("_source"),
    )
    return docs.select("id", F.to_json(action, {"ignoreNullFields": "false"}).alias("line"))


def write_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the lines as text files and return (id, line) read back."""
    lines.select("line").write.mode("overwrite").text(path)
    back = spark.read.text(path)
    return back.select(F.get_json_object("value", "$._id").alias("id"), F.col("value").alias("line"))
