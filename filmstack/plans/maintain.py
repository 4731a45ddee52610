"""Maintenance writes on stored tables: insert-if-absent appends and
cascading deletes.  Each writes a new folder (or partition) and returns what
it reads back, so later lazy evaluation cannot see a changed target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.operators.catalogue import Catalogue
from filmstack.operators.constraints import cascade_delete, insert_if_absent, without_deleted
from filmstack.sources.snapshot import POSITION
from filmstack.specs import LOAD_ORDER

LOAD = "load_id"


def append_if_absent(spark: SparkSession, batch: DataFrame, target: str,
                     load_id: str | None = None) -> DataFrame:
    """Append the first row of each id of ``batch`` that ``target`` lacks,
    as the partition ``load_id`` of the target folder; returns the appended
    rows.  A replay with the same ``load_id`` decides the same way, and a new
    run of the same batch appends nothing."""
    load_id = load_id or uuid.uuid4().hex
    cols = [c for c in batch.columns if c != POSITION]
    stored = spark.read.parquet(target).where(F.col(LOAD) != load_id).select("id")
    new_rows = insert_if_absent(batch, stored).select(*cols)
    path = f"{target.rstrip('/')}/{LOAD}={load_id}"
    new_rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delete_with_cascade(spark: SparkSession, cat: Catalogue, deleted: dict[str, DataFrame],
                        location: str) -> DataFrame:
    """Write the valid tables without the deleted entities and the links
    referencing them to ``location``; returns (tbl, id) of removed rows."""
    removed_path = f"{location.rstrip('/')}/_removed"
    cascade_delete(cat, deleted).write.mode("overwrite").parquet(removed_path)
    removed = spark.read.parquet(removed_path)
    for table in LOAD_ORDER:
        without_deleted(cat, table, removed).drop(POSITION).write.mode("overwrite").parquet(
            f"{location.rstrip('/')}/{table}"
        )
    return removed
