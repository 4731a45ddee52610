"""Streaming snapshot ingest.

Snapshot files landing in ``<landing>/<table>/`` are read as file streams,
one table after another in parents-first order, each drained with an
``availableNow`` trigger.  Every micro-batch runs the batch migration rules
(validation, first-wins per id, key and reference checks) against what is
already stored, and writes its rows as its own load partition: a replayed
micro-batch overwrites itself, so a restart neither loses nor duplicates.
The ids that a micro-batch decides on are kept, so a later row of a rejected id
is skipped, as it would be if all rows came at once.
Source order inside a batch is (file, row) and batches follow arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.plans.migrate import REPORT_SCHEMA, load_table
from filmstack.sources.snapshot import declared_schema, with_position
from filmstack.sources.store import LOAD, Store
from filmstack.specs import LOAD_ORDER


class SnapshotStreamIngest:
    def __init__(self, spark: SparkSession, landing: str, store: Store, checkpoints: str,
                 batch_time: Column, files_per_batch: int = 1):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.store = store
        self.checkpoints = checkpoints.rstrip("/")
        self.batch_time = batch_time
        self.files_per_batch = files_per_batch

    def _process(self, table: str):
        def run(batch: DataFrame, epoch: int) -> None:
            load_id = f"s{epoch:012d}"
            name = f"judged/tbl={table}"
            # Names sort by epoch; a replay sees what its first attempt saw.
            self.store.write_side(name, self.spark.createDataFrame([], "id string"), load_id)
            before = self.store.read_side(name).where(F.col(LOAD) < load_id).select("id")
            result = load_table(self.store, table, batch, load_id, self.batch_time, before)
            self.store.write_side(name, result.judged, load_id)
            row = self.spark.createDataFrame([(table, *result.counts)], REPORT_SCHEMA)
            self.store.write_side(f"stream_reports/tbl={table}", row.drop("tbl"), load_id)
        return run

    def run_available(self) -> None:
        """Ingest every file that has landed so far, parents first."""
        self.store.ensure_tables()
        for table in LOAD_ORDER:
            source = (
                self.spark.readStream.schema(declared_schema(table))
                .option("maxFilesPerTrigger", self.files_per_batch)
                .parquet(f"{self.landing}/{table}")
            )
            query = (
                with_position(source)
                .writeStream.foreachBatch(self._process(table))
                .option("checkpointLocation", f"{self.checkpoints}/{table}")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

    def report(self) -> DataFrame:
        """tbl, inserted, rejected, skipped summed over all micro-batches."""
        rows = self.store.read_side("stream_reports")
        return rows.groupBy("tbl").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("inserted", "rejected", "skipped")]
        )
