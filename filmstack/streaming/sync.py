"""Continuous sync of the movies, genres and persons collections.

Changed rows of film_work, genre and person arrive as files in
``<landing>/<table>/``.  The three file streams are unioned into one stream
of change events, so a single query (one writer per collection) updates all
three collections.  Each micro-batch re-reads the whole catalogue, rebuilds
the documents of every film the batch's changes affect, upserts them with
the micro-batch id as the batch, and keeps rejected documents beside them.
After the writes each cursor moves to the latest modified of the batch's valid
rows, but never back.  The stream checkpoint records progress; a replayed
micro-batch overwrites its own partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.functions.ids import canonical_uuid
from filmstack.operators import documents as docs
from filmstack.operators.catalogue import open_catalogue
from filmstack.operators.changes import films_linked_to
from filmstack.operators.document_checks import split_documents
from filmstack.plans.sync import Workspace, materialize_at
from filmstack.sources.snapshot import declared_schema
from filmstack.specs import DOCUMENTS, ENTITY_TABLES

# Cursor keys each change stream advances.
_KEYS = {
    "film_work": ("film_work_modified",),
    "genre": ("genre_modified", "genres_table"),
    "person": ("person_modified", "persons_table"),
}


class ContinuousSync:
    def __init__(self, spark: SparkSession, catalogue_root: str, landing: str,
                 ws: Workspace, checkpoint: str, files_per_batch: int = 1):
        self.spark = spark
        self.catalogue_root = catalogue_root
        self.landing = landing.rstrip("/")
        self.ws = ws
        self.checkpoint = checkpoint
        self.files_per_batch = files_per_batch

    def collections(self) -> dict:
        return {name: self.ws.collection(name) for name in DOCUMENTS}

    def _changes(self) -> DataFrame:
        streams = [
            self.spark.readStream.schema(declared_schema(t))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(f"{self.landing}/{t}")
            .select(F.lit(t).alias("tbl"), F.col("id").alias("raw_id"), "modified")
            for t in ENTITY_TABLES
        ]
        return reduce(DataFrame.unionByName, streams)

    def _process(self, batch: DataFrame, epoch: int) -> None:
        cat = open_catalogue(self.spark, self.catalogue_root)
        events = batch.select("tbl", canonical_uuid(F.col("raw_id")).alias("id"), "modified").where(
            F.col("id").isNotNull()
        )
        ids = {t: events.where(F.col("tbl") == t).select("id").distinct() for t in ENTITY_TABLES}
        rdir = self.ws.round_dir(epoch)
        affected = reduce(
            DataFrame.unionByName,
            [
                ids["film_work"],
                films_linked_to(cat, "genre_film_work", "genre_id", ids["genre"]).select(F.col("film_id").alias("id")),
                films_linked_to(cat, "person_film_work", "person_id", ids["person"]).select(F.col("film_id").alias("id")),
            ],
        )
        affected = materialize_at(affected.distinct(), f"{rdir}/affected")
        built = {
            "movies": docs.movie_documents_for(cat, affected),
            "genres": docs.genre_documents(cat).join(ids["genre"], "id", "left_semi"),
            "persons": docs.person_documents(cat).join(ids["person"], "id", "left_semi"),
        }
        colls = self.collections()
        for name, frame in built.items():
            frame = materialize_at(frame, f"{rdir}/{name}-built")
            valid, rejected = split_documents(frame, DOCUMENTS[name])
            rejected.write.mode("overwrite").parquet(f"{rdir}/{name}-rejected")
            colls[name].upsert(valid, epoch)
        valid_events = reduce(
            DataFrame.unionByName,
            [
                events.where(F.col("tbl") == t).join(cat.valid(t).select("id", "modified"), ["id", "modified"], "left_semi")
                for t in ENTITY_TABLES
            ],
        )
        latest = valid_events.groupBy("tbl").agg(F.max("modified").alias("modified"))
        cursors = reduce(
            DataFrame.unionByName,
            [
                latest.where(F.col("tbl") == t).select(F.lit(k).alias("key"), "modified")
                for t, keys in _KEYS.items()
                for k in keys
            ],
        )
        log = self.ws.cursor_log()
        saved = log.read().groupBy("key").agg(F.max_by("modified", "saved_at").alias("saved"))
        ahead = cursors.join(saved, "key", "left").where(F.col("saved").isNull() | (F.col("modified") > F.col("saved")))
        log.append(materialize_at(ahead.select("key", "modified"), f"{rdir}/cursors"))

    def run_available(self) -> None:
        """Process every change file landed so far."""
        self.collections()
        query = (
            self._changes()
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
