"""Validated, repeatable migration of a snapshot into the stored catalogue.

Per table, parents first:

1. rows failing validation are quarantined whole, with their reasons;
2. of valid rows sharing a canonical id the first in source order is a
   candidate, later ones are skipped, and so are ids already stored;
3. a link candidate whose reference has no stored parent is rejected;
4. a candidate whose unique key (person name, genre name, link key) equals a
   stored row's, or an earlier candidate's, is rejected;
5. the rest are stamped with one batch time and written as this load's
   partition.

Every step is a join or a grouped first-wins aggregate; nothing is
sequential.  Re-running a load (same ``load_id``) overwrites its own
partition and decides exactly as before; a new load of the same snapshot
inserts nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstack.functions.ids import packed_uuid, unpacked_uuid
from filmstack.operators.constraints import first_per_key, stamp
from filmstack.operators.validation import REASONS, canonicalize, conform, split_valid
from filmstack.sources.snapshot import POSITION, SnapshotScan
from filmstack.sources.store import Store
from filmstack.specs import LOAD_ORDER, TABLES

REPORT_SCHEMA = "tbl string, inserted bigint, rejected bigint, skipped bigint"


@dataclass
class TableLoad:
    table: str
    inserted: DataFrame
    rejected: DataFrame
    judged: DataFrame
    counts: tuple[int, int, int]


def load_table(store: Store, table: str, raw: DataFrame, load_id: str,
               batch_time: Column, judged: DataFrame | None = None) -> TableLoad:
    """Load one table's rows (any batch of them) into ``store``.

    ``judged`` holds ids that earlier batches of the same load decided on,
    inserted or not; their rows are skipped.  The result lists the ids that
    this batch decided on.

    The source is read once for its valid rows and once for the others, which costs less
    than to write all of them with their reasons.  Candidates that references or keys
    can reject are written once with the verdict, in the load's work folder."""
    spec = TABLES[table]
    valid, invalid = split_valid(raw, table)
    earlier = store.read(table, exclude_load=load_id)
    first_load = earlier.isEmpty()
    rows = conform(canonicalize(valid, table), table, keep=(POSITION,))
    candidates = first_per_key(_with_ids(rows, table, packed_uuid), ["id"])
    if not first_load:
        candidates = candidates.join(_with_ids(earlier.select("id"), table, packed_uuid), "id", "left_anti")
    if judged is not None:
        candidates = candidates.join(_with_ids(judged.select("id"), table, packed_uuid), "id", "left_anti")
    if spec.refs or spec.unique:
        decided = with_conflicts(store, table, candidates, None if first_load else earlier)
        decided.write.mode("overwrite").parquet(f"{store.root}/_work/{load_id}/{table}/candidates")
        decided = _with_ids(store.spark.read.parquet(f"{store.root}/_work/{load_id}/{table}/candidates"), table, unpacked_uuid)
        lost = decided.where(F.col(REASONS).isNotNull())
        kept = decided.where(F.col(REASONS).isNull())
        conflicts = [lost.select("id", REASONS, F.to_json(F.struct(*candidates.columns)).alias("row"))]
    else:
        kept, conflicts = _with_ids(candidates, table, unpacked_uuid), []

    inserted = store.write_load(table, stamp(kept, batch_time, spec.entity), load_id)
    quarantine = invalid.select(F.col("id").cast("string").alias("id"), REASONS, F.to_json(F.struct(*raw.columns)).alias("row"))
    quarantine = reduce(DataFrame.unionByName, conflicts, quarantine).withColumnRenamed(REASONS, "reasons")
    rejected = store.write_side(f"quarantine/tbl={table}", quarantine, load_id)

    n_inserted, n_rejected = inserted.count(), rejected.count()
    decided_ids = decided.select("id") if conflicts else inserted.select("id")
    return TableLoad(table, inserted, rejected, decided_ids, (n_inserted, n_rejected, raw.count() - n_inserted - n_rejected))


def _with_ids(rows: DataFrame, table: str, form: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with its id and references in another form."""
    return rows.withColumns({c: form(F.col(c)) for c in ("id", *TABLES[table].ref_names) if c in rows.columns})


def with_conflicts(store: Store, table: str, candidates: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``candidates``, whose ids are packed, with the columns at fault, or null, in ``_reasons``: references
    without a stored parent, else a unique key that a row of ``earlier`` or an earlier
    candidate holds.

    The last reference leads the key of a link, so keys are compared where that
    reference was looked up."""
    spec = TABLES[table]
    rows = candidates
    for col, parent in spec.refs:
        parents = store.read(parent, [packed_uuid(F.col("id")).alias(col)]).distinct().withColumn(f"_{col}", F.lit(True))
        rows = rows.join(parents, col, "left")
    missing = F.array(*[F.when(F.col(f"_{col}").isNull(), F.lit(f"{col}: not stored")) for col, _ in spec.refs])
    missing = F.array_compact(missing.cast("array<string>"))
    rows = rows.withColumn(REASONS, F.when(F.size(missing) > 0, missing))
    repeated = F.array(*[F.lit(f"{', '.join(key)}: not unique") for key in spec.unique])
    for key in spec.unique:
        taken = F.lit(False)
        if earlier is not None:
            rows = rows.join(_with_ids(earlier.select(*key), table, packed_uuid).distinct().withColumn("_taken", F.lit(True)), list(key), "left")
            taken = F.col("_taken").isNotNull()
        # Rows already rejected come last, so they take no key.
        order = Window.partitionBy(*key).orderBy(F.col(REASONS).isNotNull(), POSITION)
        rows = rows.withColumn("_place", F.row_number().over(order))
        rows = rows.withColumn(REASONS, F.coalesce(REASONS, F.when(taken | (F.col("_place") > 1), repeated))).drop("_place", "_taken")
    return rows.select(*candidates.columns, REASONS)


def migrate_snapshot(spark: SparkSession, scan: SnapshotScan, store: Store,
                     batch_time: Column, load_id: str | None = None) -> DataFrame:
    """Load all five tables parents first; returns the per-table report
    (tbl, inserted, rejected, skipped) as written next to the store.
    Absent source tables load nothing and are listed in ``_absent``."""
    load_id = load_id or uuid.uuid4().hex
    store.ensure_tables()
    rows = []
    for table in LOAD_ORDER:
        result = load_table(store, table, scan.raw(table), load_id, batch_time)
        rows.append((table, *result.counts))
    store.write_side("absent", scan.absent_report(), load_id)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return store.write_side("reports", report, load_id).select("tbl", "inserted", "rejected", "skipped")
