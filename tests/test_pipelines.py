"""Sinks and pipelines: round trips, replays and restarts."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from filmstack import jobs
from filmstack.operators import documents as docs
from filmstack.operators.catalogue import open_catalogue
from filmstack.plans import sync
from filmstack.plans.maintain import append_if_absent
from filmstack.plans.migrate import load_table, migrate_snapshot
from filmstack.sources.collections import Collection
from filmstack.sources.snapshot import SnapshotScan
from filmstack.sources.store import Store
from filmstack.specs import LOAD_ORDER, MOVIES
from tests.helpers import rows, write_tables, ts, uid



def batch_time():
    return F.lit("2024-05-01 00:00:00").cast("timestamp")


def test_bulk_lines_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = {r["id"]: json.loads(r["line"]) for r in jobs.bulk_actions(spark, root).collect()}
    built = {r["id"]: r.asDict(recursive=True) for r in jobs.movie_documents(spark, root).collect()}
    assert set(lines) == set(built)
    for doc_id, action in lines.items():
        assert action["_index"] == "movies" and action["_id"] == doc_id
        assert set(action["_source"]) == set(MOVIES.names)
        src = action["_source"]
        assert src["actors"] == built[doc_id]["actors"]
        assert src["actors_names"] == built[doc_id]["actors_names"]


def test_batch_without_rows_loads_nothing(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables", {"genre": []})
    store = Store(spark, f"{scratch}/store")
    store.ensure_tables()
    assert load_table(store, "genre", SnapshotScan(spark, root).raw("genre"), "one", batch_time()).counts == (0, 0, 0)


def test_a_load_writes_less_beside_the_store_than_into_it(spark, data_dir, scratch):
    store = Store(spark, f"{scratch}/store")
    migrate_snapshot(spark, SnapshotScan(spark, f"{data_dir}/sf0.01"), store, batch_time(), "one")

    def size(folder):
        return sum(f.stat().st_size for f in Path(store.root, folder).rglob("*.parquet"))

    assert 0 < size("_work") < sum(size(table) for table in LOAD_ORDER)


def test_migrate_counts_and_rerun(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = Store(spark, f"{scratch}/store")
    scan = SnapshotScan(spark, root)
    first = {r["tbl"]: r for r in migrate_snapshot(spark, scan, store, batch_time(), "one").collect()}
    for table, r in first.items():
        total = spark.read.parquet(f"{root}/{table}.parquet").count()
        assert r["inserted"] + r["rejected"] + r["skipped"] == total
    stored_before = rows(store.read("person"))
    again = {r["tbl"]: r for r in migrate_snapshot(spark, scan, store, batch_time(), "two").collect()}
    assert all(r["inserted"] == 0 for r in again.values())
    assert rows(store.read("person").where(F.col("load_id") == "one")) == [
        r for r in stored_before if r[-1] == "one"
    ]
    replay = {r["tbl"]: r for r in migrate_snapshot(spark, scan, store, batch_time(), "one").collect()}
    assert replay == first
    names = store.read("person").groupBy("full_name").count().where("count > 1").count()
    assert names == 0


def test_append_if_absent(spark, scratch):
    batch = spark.createDataFrame(
        [("a", "first", (("f", 0))), ("a", "second", ("f", 1)), ("b", "new", ("f", 2))],
        "id string, title string, _pos struct<file:string,row:bigint>",
    )
    target = f"{scratch}/target"
    spark.createDataFrame([("b", "old")], "id string, title string").write.parquet(f"{target}/load_id=seed")
    got = append_if_absent(spark, batch, target, "x")
    assert rows(got.select("id", "title")) == [("a", "first")]
    assert append_if_absent(spark, batch, target, "y").count() == 0


def test_collection_upsert_is_idempotent(spark, scratch):
    coll = Collection(spark, f"{scratch}/genres", __import__("filmstack.specs", fromlist=["GENRES"]).GENRES).ensure()
    coll.upsert(spark.createDataFrame([("g1", "Old", None), ("gone", "X", None)], "id string, name string, description string"), 1)
    batch = spark.createDataFrame([("g1", "New", "d")], "id string, name string, description string")
    coll.upsert(batch, 2)
    coll.upsert(batch, 2)
    assert rows(coll.current()) == [("g1", "New", "d"), ("gone", "X", None)]


def test_sync_round_equals_full_build_and_survives_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    cat = open_catalogue(spark, root)
    full = docs.movie_documents(cat)
    ws = sync.Workspace(spark, f"{scratch}/ws")
    result = sync.sync_movies(ws, cat, round_id=1, saved_at=F.lit("2030-01-01").cast("timestamp"))
    assert rows(result.collection) == rows(full)
    # Nothing changed since: the next round writes nothing.
    assert sync.sync_movies(ws, cat, round_id=2, saved_at=F.lit("2030-01-02").cast("timestamp")).written == 0
    # A crash after the write and before the cursor save: replaying with the
    # same round id and cursors gives the same collection.
    ws2 = sync.Workspace(spark, f"{scratch}/ws2")
    coll = ws2.collection("movies")
    coll.upsert(full, 7)
    replayed = sync.sync_movies(ws2, cat, round_id=7)
    assert rows(replayed.collection) == rows(full)


def test_incremental_rounds_follow_entity_changes(spark, scratch):
    # Made-up catalogue: one film, one person renamed between rounds.
    def tables(name, modified):
        return {
            "film_work": [(uid(1), "Film", None, None, 7.0, "movie", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))],
            "genre": [], "genre_film_work": [],
            "person": [(uid(2), name, ts("2024-01-01 00:00:00"), ts(modified))],
            "person_film_work": [(uid(3), uid(2), uid(1), "actor", None)],
        }
    root = write_tables(spark, f"{scratch}/cat", tables("Ann", "2024-01-01 00:00:00"))
    ws = sync.Workspace(spark, f"{scratch}/ws")
    sync.sync_movies(ws, open_catalogue(spark, root), round_id=1, saved_at=F.lit("2030-01-01").cast("timestamp"))
    root = write_tables(spark, f"{scratch}/cat", tables("Anna", "2024-02-01 00:00:00"))
    out = sync.sync_movies(ws, open_catalogue(spark, root), round_id=2, saved_at=F.lit("2030-01-02").cast("timestamp"))
    assert out.written == 1
    assert rows(out.collection) == rows(docs.movie_documents(open_catalogue(spark, root)))


def test_reconcile(spark):
    fields = ["title"]
    stored = spark.createDataFrame([("a", "x"), ("b", "y"), ("gone", "z")], "id string, title string")
    rebuilt = spark.createDataFrame([("a", "x"), ("b", "Y"), ("new", "n")], "id string, title string")
    got = rows(sync.reconcile(stored, rebuilt, fields))
    assert got == [("b", "differs"), ("gone", "extra"), ("new", "missing")]
