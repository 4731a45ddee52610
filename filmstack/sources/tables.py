"""Catalogue tables and document collections by name in Spark's catalogue.

Collections are bucketed and sorted by ``id``, so an upsert joins stored documents
where they lie and shuffles only the new ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.specs import DOCUMENTS, TABLES

#: Buckets of a new collection.  A bucket should fit one task at full size.
BUCKETS = 64


def declared_columns() -> dict[str, dict[str, str]]:
    """Type of every declared column, by table and collection."""
    tables = {name: spec.snapshot for name, spec in TABLES.items()} | {name: spec.fields for name, spec in DOCUMENTS.items()}
    return {name: {c: T._parse_datatype_string(t).simpleString() for c, t in columns} for name, columns in tables.items()}


def ensure_tables(spark: SparkSession, database: str, location: str, buckets: int = BUCKETS) -> DataFrame:
    """Create the missing tables and collections of ``database`` below ``location``,
    and report on all: name, status, differs, rows.

    Existing ones stay as they are.  Those with other columns have the status
    ``changed``, and ``differs`` names the columns that are missing, undeclared or of
    another type.  The order of columns is free."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    report = []
    for name, columns in declared_columns().items():
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            held = {f.name: f.dataType.simpleString() for f in spark.table(table).schema}
            differs = sorted(c for c in held.keys() | columns.keys() if held.get(c) != columns.get(c))
            status, rows = "changed" if differs else "kept", spark.table(table).count()
        else:
            fields = ", ".join(f"`{c}` {t}" for c, t in columns.items())
            clustered = f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS" if name in DOCUMENTS else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fields}) USING parquet {clustered}")
            differs, status, rows = [], "created", 0
        report.append((name, status, differs, rows))
    return spark.createDataFrame(report, "name string, status string, differs array<string>, rows bigint")


def bucket_count(spark: SparkSession, table: str) -> int:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").collect()
    if not rows:
        raise ValueError(f"{table} has no buckets")
    return int(rows[0]["data_type"])


def upserted(stored: DataFrame, docs: DataFrame, buckets: int, removed: DataFrame | None = None) -> DataFrame:
    """``stored`` with ``docs`` in place of their earlier versions and without the
    ids in ``removed``."""
    docs = docs.select(*stored.columns).repartition(buckets, "id")
    gone = docs.select("id") if removed is None else docs.select("id").unionByName(removed.select("id"))
    return stored.join(gone, "id", "left_anti").select(*stored.columns).unionByName(docs)


def upsert(spark: SparkSession, table: str, docs: DataFrame, location: str, removed: DataFrame | None = None) -> None:
    """Write ``docs`` (one row per id) into a bucketed collection.

    The merged collection goes to a new folder below ``location``, and the table then
    points there.  Readers see the state before or after, and a run that breaks off
    changes nothing."""
    buckets, version = bucket_count(spark, table), uuid.uuid4().hex[:12]
    path, written = f"{location.rstrip('/')}/{version}", f"{table.rstrip('`')}_{version}" + ("`" if table.endswith("`") else "")
    merged = upserted(spark.table(table), docs, buckets, removed)
    merged.write.format("parquet").bucketBy(buckets, "id").sortBy("id").option("path", path).saveAsTable(written)
    # The table was given its folder, so its files stay when the name goes.
    spark.sql(f"DROP TABLE {written}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Fill a table with ``rows`` by column name; absent columns are null."""
    held = spark.table(table).schema
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in held]
    rows.select(*columns).write.insertInto(table, overwrite=True)
