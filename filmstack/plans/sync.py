"""Sync rounds: keep the document collections current.

A round reads the current cursors (one value per key reaches the driver),
materialises each key's change set in the round's work folder, rebuilds the
documents those changes affect, validates and upserts them, and only then
appends the new cursors.  A crash before the cursor append replays the same
change sets; upserts overwrite, so the replay ends in the same collection.
A round whose change sets are empty writes nothing.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.functions.ids import canonical_uuid
from filmstack.operators import documents as docs
from filmstack.operators.catalogue import Catalogue
from filmstack.operators.changes import changed_entities, cursor_bound, cursor_values, films_linked_to, ts_literal
from filmstack.operators.document_checks import split_documents
from filmstack.plans.migrate import migrate_snapshot
from filmstack.sources.collections import Collection
from filmstack.sources.cursors import CursorLog
from filmstack.sources.links import FILM, LinkFiles
from filmstack.sources.postings import Postings
from filmstack.sources.snapshot import SnapshotScan, with_position
from filmstack.sources.store import Store
from filmstack.specs import (
    CURSOR_TABLES,
    DELETION_CURSOR,
    DOCUMENTS,
    ENTITY_TABLES,
    FLAT_CURSORS,
    GENRES,
    LINK_CURSOR,
    LINK_TABLES,
    LOAD_ORDER,
    MOVIE_CURSORS,
    MOVIES,
    PERSONS,
)


@dataclass
class Workspace:
    """Where a deployment keeps its collections, cursor log and round files.

    With ``links``, rounds look links up there instead of reading the link tables.
    The files learn of links through new films and the log of link changes."""

    spark: SparkSession
    root: str
    seed_log: DataFrame | None = None
    links: LinkFiles | None = None

    def collection(self, name: str) -> Collection:
        return Collection(self.spark, f"{self.root}/collections/{name}", DOCUMENTS[name]).ensure()

    def cursor_log(self) -> CursorLog:
        return CursorLog(self.spark, f"{self.root}/cursors", self.seed_log).ensure()

    def round_dir(self, round_id: int) -> str:
        return f"{self.root}/rounds/{round_id}"

    def deletions(self) -> DataFrame:
        """Deletions that rounds have applied: tbl, id, deleted_at."""
        schema = "tbl string, id string, deleted_at timestamp, round bigint"
        self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("round").parquet(f"{self.root}/deletions")
        return self.spark.read.schema(schema).parquet(f"{self.root}/deletions").drop("round")

    def remaining(self, cat: Catalogue) -> Catalogue:
        """``cat`` without the entities that applied deletions delete.  The tables
        still hold them, so every round and rebuild builds documents from this."""
        log = self.deletions()
        if log.isEmpty():
            return cat
        gone = deleted_entities(cat, log)
        return cat.without({t: gone.where(F.col("tbl") == t) for t in ENTITY_TABLES})


@dataclass
class RoundResult:
    collection: DataFrame
    written: int
    cursors: DataFrame
    processed: DataFrame


def new_round_id() -> int:
    return time.time_ns() // 1000


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; a replay overwrites it."""
    return _materialize(df.sparkSession, df, path)


def _cursor_rows(spark: SparkSession, changes: dict[str, DataFrame], cursors: dict) -> DataFrame:
    parts = []
    for key, changed in changes.items():
        cur = cursors.get(key)
        fallback = ts_literal(cur) if cur is not None else F.lit(None).cast("timestamp")
        parts.append(
            changed.agg(F.max("modified").alias("m")).select(
                F.lit(key).alias("key"), F.greatest("m", fallback).alias("modified")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _processed(changes: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [c.select(F.lit(k).alias("key"), "id") for k, c in changes.items()],
    )


def _finish(ws: Workspace, coll: Collection, round_id: int, rebuilt: DataFrame,
            spec, changes: dict[str, DataFrame], cursors: dict,
            saved_at: Column | None) -> RoundResult:
    spark = ws.spark
    rdir = ws.round_dir(round_id)
    new_cursors = _materialize(spark, _cursor_rows(spark, changes, cursors), f"{rdir}/{spec.collection}-cursors")
    written = 0
    if any(c.limit(1).count() > 0 for c in changes.values()):
        # Built once; the valid and rejected documents are both read from it.
        built = _materialize(spark, rebuilt, f"{rdir}/{spec.collection}-built")
        valid, rejected = split_documents(built, spec)
        rejected.write.mode("overwrite").parquet(f"{rdir}/{spec.collection}-rejected")
        written = coll.upsert(valid, round_id)
        # Cursors move only after the documents are written.
        ws.cursor_log().append(new_cursors, saved_at)
    return RoundResult(coll.current(), written, new_cursors, _processed(changes))


def _learn_links(ws: Workspace, cat: Catalogue, cursor: str | None, relinked: DataFrame | None, round_id: int,
                 lookback: timedelta | None = None) -> None:
    """Bring the link files up to the films created since the cursor and those in
    ``relinked``."""
    if ws.links is None:
        return
    films, bound = cat.valid("film_work"), cursor_bound(cursor, lookback)
    if bound is not None:
        films = films.where((F.col("modified") > bound) & F.coalesce(F.col("created") > bound, F.lit(True)))
    films = films.select("id") if relinked is None else films.select("id").unionByName(relinked.select("id"))
    films = materialize_at(films.distinct(), f"{ws.round_dir(round_id)}/relinked")
    if not films.isEmpty():
        ws.links.update(cat, films, round_id)


def _movies_of(ws: Workspace, cat: Catalogue, films: DataFrame) -> DataFrame:
    """Documents of ``films`` (column ``id``)."""
    if ws.links is not None:
        cat = cat.with_links({table: ws.links.of(table, FILM, films) for table in LINK_TABLES})
    return docs.movie_documents_for(cat, films)


def _films_naming(ws: Workspace, cat: Catalogue, genres: DataFrame, persons: DataFrame) -> DataFrame:
    """Ids of the films linked to any of the genres or persons."""
    if ws.links is not None:
        found = ws.links.of("genre_film_work", "genre_id", genres).select(FILM)
        return found.unionByName(ws.links.of("person_film_work", "person_id", persons).select(FILM)).withColumnRenamed(FILM, "id")
    tagged = films_linked_to(cat, "genre_film_work", "genre_id", genres)
    credited = films_linked_to(cat, "person_film_work", "person_id", persons)
    return tagged.select("film_id").unionByName(credited.select("film_id")).withColumnRenamed("film_id", "id")


def sync_movies(ws: Workspace, cat: Catalogue, round_id: int | None = None,
                saved_at: Column | None = None, lookback: timedelta | None = None) -> RoundResult:
    """Rebuild every film affected since the three movie cursors, or since
    ``lookback`` before them."""
    spark = ws.spark
    round_id = round_id or new_round_id()
    rdir = ws.round_dir(round_id)
    cursors = cursor_values(ws.cursor_log().read(), tuple(MOVIE_CURSORS))
    changes = {
        key: _materialize(spark, changed_entities(cat, table, cursors[key], lookback), f"{rdir}/changes/{key}")
        for key, table in MOVIE_CURSORS.items()
    }
    _learn_links(ws, cat, cursors["film_work_modified"], None, round_id, lookback)
    affected = changes["film_work_modified"].select("id").unionByName(
        _films_naming(ws, cat, changes["genre_modified"], changes["person_modified"])
    )
    # Written once: the films and both link tables are restricted to it.
    affected = _materialize(spark, affected.distinct(), f"{rdir}/affected")
    rebuilt = _movies_of(ws, ws.remaining(cat), affected)
    return _finish(ws, ws.collection("movies"), round_id, rebuilt, MOVIES, changes, cursors, saved_at)


def _sync_flat(ws: Workspace, cat: Catalogue, key: str, spec, build, round_id, saved_at, lookback) -> RoundResult:
    spark = ws.spark
    round_id = round_id or new_round_id()
    rdir = ws.round_dir(round_id)
    cursors = cursor_values(ws.cursor_log().read(), (key,))
    table = FLAT_CURSORS[key]
    changed = _materialize(spark, changed_entities(cat, table, cursors[key], lookback), f"{rdir}/changes/{key}")
    entity = ws.remaining(cat).entity(table).join(changed.select("id"), "id", "left_semi")
    rebuilt = build(entity)
    return _finish(ws, ws.collection(spec.collection), round_id, rebuilt, spec, {key: changed}, cursors, saved_at)


def sync_genres(ws: Workspace, cat: Catalogue, round_id: int | None = None,
                saved_at: Column | None = None, lookback: timedelta | None = None) -> RoundResult:
    return _sync_flat(ws, cat, "genres_table", GENRES,
                      lambda g: g.select("id", "name", "description"), round_id, saved_at, lookback)


def sync_persons(ws: Workspace, cat: Catalogue, round_id: int | None = None,
                 saved_at: Column | None = None, lookback: timedelta | None = None) -> RoundResult:
    return _sync_flat(ws, cat, "persons_table", PERSONS,
                      lambda p: p.select("id", "full_name"), round_id, saved_at, lookback)


def _relinked_films(log: DataFrame, cursor: str | None) -> DataFrame:
    """id, modified (the latest change) of the films that link changes after the
    cursor name, before or after the change."""
    taken = _after(log, "changed_at", cursor)
    films = F.array(canonical_uuid(F.col("old_film_work_id")), canonical_uuid(F.col("film_work_id")))
    named = taken.select(F.explode(films).alias("id"), F.col("changed_at").alias("modified"))
    return named.groupBy("id").agg(F.max("modified").alias("modified"))


def _after(log: DataFrame, column: str, cursor: str | None) -> DataFrame:
    bound = cursor_bound(cursor)
    return log if bound is None else log.where(F.col(column) > bound)


def sync_link_changes(ws: Workspace, cat: Catalogue, log: DataFrame, round_id: int | None = None,
                      saved_at: Column | None = None) -> RoundResult:
    """Rebuild the films that a link change after the cursor ``link_changes``
    names, before or after the change.  Link rows carry no time of their own,
    so the other rounds don't see them."""
    round_id = round_id or new_round_id()
    cursors = cursor_values(ws.cursor_log().read(), (LINK_CURSOR,))
    named = _materialize(ws.spark, _relinked_films(log, cursors[LINK_CURSOR]), f"{ws.round_dir(round_id)}/changes/{LINK_CURSOR}")
    if ws.links is not None and not named.isEmpty():
        ws.links.update(cat, named, round_id)
    rebuilt = _movies_of(ws, ws.remaining(cat), named)
    return _finish(ws, ws.collection("movies"), round_id, rebuilt, MOVIES, {LINK_CURSOR: named}, cursors, saved_at)


def deleted_entities(cat: Catalogue, log: DataFrame) -> DataFrame:
    """tbl, id, deleted_at (the latest) of the view's entities that the log
    deletes.  One created after its last deletion was inserted again and stays,
    as does one whose creation time is unknown."""
    named = log.select("tbl", canonical_uuid(F.col("id")).alias("id"), "deleted_at")
    latest = named.groupBy("tbl", "id").agg(F.max("deleted_at").alias("deleted_at"))
    entities = reduce(
        DataFrame.unionByName,
        [cat.entity(t).select(F.lit(t).alias("tbl"), "id", "created") for t in ENTITY_TABLES],
    )
    return entities.join(latest, ["tbl", "id"]).where(F.col("deleted_at") >= F.col("created")).drop("created")


def _apply_deletions(ws: Workspace, cat: Catalogue, log: DataFrame, cursor: str | None,
                     round_id: int) -> tuple[Catalogue, dict[str, DataFrame]]:
    """Save what the log deletes, for this round and all later ones.  Returns the
    remaining catalogue and, by table, the entities deleted after the cursor."""
    # A first round may find a cursor but no saved deletions; it takes the whole log.
    taken = log if ws.deletions().isEmpty() else _after(log, "deleted_at", cursor)
    latest = taken.groupBy("tbl", canonical_uuid(F.col("id")).alias("id")).agg(F.max("deleted_at").alias("deleted_at"))
    latest.write.mode("overwrite").parquet(f"{ws.root}/deletions/round={round_id}")
    deleted = materialize_at(deleted_entities(cat, ws.deletions()), f"{ws.round_dir(round_id)}/deleted")
    gone = {t: deleted.where(F.col("tbl") == t) for t in ENTITY_TABLES}
    return cat.without(gone), {t: _after(ids, "deleted_at", cursor) for t, ids in gone.items()}


def _write_documents(ws: Workspace, built: dict[str, DataFrame], removed: dict[str, DataFrame], round_id: int) -> None:
    """Upsert valid documents into their collections and drop removed entities."""
    rdir = ws.round_dir(round_id)
    for (name, rows), table in zip(built.items(), ENTITY_TABLES, strict=True):
        valid, rejected = split_documents(materialize_at(rows, f"{rdir}/{name}-built"), DOCUMENTS[name])
        rejected.write.mode("overwrite").parquet(f"{rdir}/{name}-rejected")
        ws.collection(name).upsert(valid, round_id, removed[table])


def sync_deletions(ws: Workspace, cat: Catalogue, log: DataFrame, round_id: int | None = None,
                   saved_at: Column | None = None) -> None:
    """Remove the documents of entities deleted after the cursor ``deletions``,
    and rebuild the remaining movies that named a deleted genre or person."""
    spark, round_id = ws.spark, round_id or new_round_id()
    rdir = ws.round_dir(round_id)
    cursor = cursor_values(ws.cursor_log().read(), (DELETION_CURSOR,))[DELETION_CURSOR]
    latest = _after(log, "deleted_at", cursor).agg(F.max("deleted_at").alias("modified")).where(F.col("modified").isNotNull())
    latest = _materialize(spark, latest.select(F.lit(DELETION_CURSOR).alias("key"), "modified"), f"{rdir}/deletions-cursor")
    if latest.isEmpty():
        return
    remaining, new = _apply_deletions(ws, cat, log, cursor, round_id)
    touched = _materialize(spark, _films_naming(ws, cat, new["genre"], new["person"]).distinct(), f"{rdir}/touched")
    built = {name: spark.createDataFrame([], spec.ddl) for name, spec in DOCUMENTS.items()}
    _write_documents(ws, built | {"movies": _movies_of(ws, remaining, touched)}, new, round_id)
    ws.cursor_log().append(latest, saved_at)


def sync_all_changes(ws: Workspace, cat: Catalogue, link_log: DataFrame, deletion_log: DataFrame,
                     round_id: int | None = None, saved_at: Column | None = None) -> int:
    """One round of all collections with every kind of change: edited entities,
    changed links and deletions.  A movie that several of them reach is built
    once.  A round without changes writes nothing.  Returns the round's id."""
    spark, round_id = ws.spark, round_id or new_round_id()
    rdir = ws.round_dir(round_id)
    cursors = cursor_values(ws.cursor_log().read(), (*CURSOR_TABLES, LINK_CURSOR, DELETION_CURSOR))
    found = {key: changed_entities(cat, table, cursors[key]) for key, table in CURSOR_TABLES.items()}
    found[LINK_CURSOR] = _relinked_films(link_log, cursors[LINK_CURSOR])
    found[DELETION_CURSOR] = _after(deletion_log, "deleted_at", cursors[DELETION_CURSOR]).select("id", F.col("deleted_at").alias("modified"))
    changes = {key: _materialize(spark, rows, f"{rdir}/changes/{key}") for key, rows in found.items()}
    if all(rows.isEmpty() for rows in changes.values()):
        return round_id
    new_cursors = _materialize(spark, _cursor_rows(spark, changes, cursors), f"{rdir}/cursors")

    remaining, new = _apply_deletions(ws, cat, deletion_log, cursors[DELETION_CURSOR], round_id)
    _learn_links(ws, cat, cursors["film_work_modified"], changes[LINK_CURSOR], round_id)
    named = _films_naming(
        ws,
        cat,
        changes["genre_modified"].select("id").unionByName(new["genre"].select("id")),
        changes["person_modified"].select("id").unionByName(new["person"].select("id")),
    )
    affected = named.unionByName(changes["film_work_modified"].select("id")).unionByName(changes[LINK_CURSOR].select("id"))
    affected = _materialize(spark, affected.distinct(), f"{rdir}/affected")
    built = {
        "movies": _movies_of(ws, remaining, affected),
        "genres": remaining.genres.join(changes["genres_table"].select("id"), "id", "left_semi").select(*GENRES.names),
        "persons": remaining.persons.join(changes["persons_table"].select("id"), "id", "left_semi").select(*PERSONS.names),
    }
    _write_documents(ws, built, new, round_id)
    ws.cursor_log().append(new_cursors, saved_at)
    return round_id


def sync_postings(ws: Workspace, postings: Postings, round_id: int) -> None:
    """Bring stored postings up to what one round wrote and removed."""
    collections = {name: ws.collection(name) for name in DOCUMENTS}
    gone = [c.removed_in(round_id).select(F.lit(name).alias("collection"), "id") for name, c in collections.items()]
    postings.add({name: c.written_in(round_id) for name, c in collections.items()}, reduce(DataFrame.unionByName, gone), round_id)


def all_documents(ws: Workspace) -> DataFrame:
    """The current documents of all collections with the fields of each; fields
    that a collection doesn't have are null."""
    parts = [ws.collection(name).current().withColumn("collection", F.lit(name)) for name in DOCUMENTS]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.select("collection", *dict.fromkeys(f for spec in DOCUMENTS.values() for f in spec.names))


def sync_round(ws: Workspace, cat: Catalogue, round_id: int | None = None,
               saved_at: Column | None = None, lookback: timedelta | None = None) -> DataFrame:
    """Movies, genres and persons in turn; key, modified, written per cursor."""
    round_id = round_id or new_round_id()
    results = [
        sync_movies(ws, cat, round_id, saved_at, lookback),
        sync_genres(ws, cat, round_id, saved_at, lookback),
        sync_persons(ws, cat, round_id, saved_at, lookback),
    ]
    rows = reduce(
        DataFrame.unionByName,
        [r.cursors.withColumn("written", F.lit(r.written).cast("bigint")) for r in results],
    )
    return _materialize(ws.spark, rows, f"{ws.round_dir(round_id)}/report")


def load_and_index(ws: Workspace, scan: SnapshotScan, store: Store, batch_time: Column) -> DataFrame:
    """Load a snapshot into ``store``, then bring all collections up to the stored
    rows.  Starting again on the same snapshot stores and writes nothing.  Returns
    the load's report."""
    report = migrate_snapshot(ws.spark, scan, store, batch_time)
    stored = Catalogue(scan, sources={table: with_position(store.read(table)) for table in LOAD_ORDER})
    sync_round(ws, stored)
    return report


def resume_round(ws: Workspace, cat: Catalogue, round_id: int | None = None) -> DataFrame:
    """Run one full round from the saved cursors; key, id of every changed
    row it processed (a batch whose cursor was never saved is replayed)."""
    round_id = round_id or new_round_id()
    results = [
        sync_movies(ws, cat, round_id),
        sync_genres(ws, cat, round_id),
        sync_persons(ws, cat, round_id),
    ]
    return reduce(DataFrame.unionByName, [r.processed for r in results])


def rebuild_all(spark: SparkSession, cat: Catalogue, location: str) -> dict[str, Collection]:
    """Write all three collections from the whole catalogue into a new
    location; the old collections stay readable until callers switch.  Where
    deletions were applied, pass ``Workspace.remaining(cat)``."""
    built = {
        "movies": docs.movie_documents(cat),
        "genres": docs.genre_documents(cat),
        "persons": docs.person_documents(cat),
    }
    out = {}
    for name, frame in built.items():
        coll = Collection(spark, f"{location}/{name}", DOCUMENTS[name])
        frame.write.mode("overwrite").parquet(f"{location}/_built/{name}")
        valid, rejected = split_documents(spark.read.parquet(f"{location}/_built/{name}"), DOCUMENTS[name])
        rejected.write.mode("overwrite").parquet(f"{location}/_rejected/{name}")
        coll.upsert(valid, 0)
        out[name] = coll
    return out


def rebuilt_ids(spark: SparkSession, location: str, collections: dict[str, Collection]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [c.versions().select(F.lit(n).alias("collection"), "id") for n, c in collections.items()],
    )


def load_report(spark: SparkSession, location: str, collections: dict[str, Collection]) -> DataFrame:
    """collection, written, failed for a rebuild at ``location``."""
    rows = []
    for name, coll in collections.items():
        written = coll.versions().count()
        failed = spark.read.parquet(f"{location}/_rejected/{name}").count()
        rows.append((name, written, failed))
    return spark.createDataFrame(rows, "collection string, written bigint, failed bigint")


def reconcile(stored: DataFrame, rebuilt: DataFrame, fields: list[str]) -> DataFrame:
    """id, status ('missing', 'extra', 'differs') comparing a stored
    collection with a rebuild; equal documents give no row.  List order and
    NULL versus [] both count as differences."""
    s = stored.select("id", F.struct(*fields).alias("_s"))
    r = rebuilt.select("id", F.struct(*fields).alias("_r"))
    both = s.join(r, "id", "full_outer")
    status = (
        F.when(F.col("_s").isNull(), "missing")
        .when(F.col("_r").isNull(), "extra")
        .when(~F.col("_s").eqNullSafe(F.col("_r")), "differs")
    )
    return both.select("id", status.alias("status")).where(F.col("status").isNotNull())
