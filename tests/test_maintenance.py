"""Named tables, merged persons, filmographies, and rounds with deletions, on a
hand-made catalogue."""

import uuid

import pytest
from pyspark.sql import functions as F

from filmstack import jobs
from filmstack.operators import documents as docs
from filmstack.operators.catalogue import open_catalogue
from filmstack.plans import sync
from filmstack.plans.migrate import migrate_snapshot
from filmstack.sources import tables
from filmstack.sources.snapshot import SnapshotScan
from filmstack.sources.store import Store
from filmstack.specs import DOCUMENTS
from tests.helpers import rows, ts, uid, write_tables
from tests.test_golden import D1, D2, D3, F1, F2, F3, F4, G2, P1, P2, P3, catalogue_rows


@pytest.fixture()
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_ensure_tables_keeps_what_is_there(spark, database, scratch):
    first = tables.ensure_tables(spark, database, f"{scratch}/db", buckets=4).collect()
    assert {r.name for r in first} == {*tables.TABLES, *DOCUMENTS} and {r.status for r in first} == {"created"}
    genre = f"{database}.genre"
    tables.replace_rows(spark, genre, spark.createDataFrame([("a", "Drama")], "id string, name string"))
    spark.sql(f"DROP TABLE {database}.person")
    spark.createDataFrame([(1, "x", "y")], "id int, full_name string, nickname string").write.option("path", f"{scratch}/p").saveAsTable(f"{database}.person")
    again = {r.name: tuple(r)[1:] for r in tables.ensure_tables(spark, database, f"{scratch}/db", buckets=4).collect()}
    assert again.pop("person") == ("changed", ["created", "id", "modified", "nickname"], 1)
    assert again.pop("genre") == ("kept", [], 1)
    assert set(map(str, again.values())) == {str(("kept", [], 0))}
    assert spark.table(genre).first()["name"] == "Drama"


def test_upsert_leaves_stored_documents_in_place(spark, database, scratch):
    tables.ensure_tables(spark, database, f"{scratch}/db", buckets=4)
    table = f"{database}.genres"

    def genres(*pairs):
        return spark.createDataFrame([(i, n, None) for i, n in pairs], DOCUMENTS["genres"].ddl)

    tables.upsert(spark, table, genres(*((str(i), "old") for i in range(50))), f"{scratch}/genres")
    tables.upsert(spark, table, genres(("7", "new"), ("99", "new")), f"{scratch}/genres", genres(("8", "")))
    want = {str(i): "old" for i in range(50) if i != 8} | {"7": "new", "99": "new"}
    assert {r.id: r.name for r in spark.table(table).collect()} == want and spark.table(table).count() == 50
    assert tables.bucket_count(spark, table) == 4

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = tables.upserted(spark.table(table), genres(("7", "newer")), 4)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plan[: plan.index("FileScan")].splitlines()
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in stored[: next(i for i, x in enumerate(stored) if "SortMergeJoin" in x) + 4])


def test_person_filmographies(spark, scratch):
    data = catalogue_rows()
    data["person_film_work"] += [(uid(61), P1, F3, "writer", None), (uid(62), P1, F3, "actor", None), (uid(63), P1, F4, "actor", None)]
    cat = open_catalogue(spark, write_tables(spark, scratch, data))
    got = {(r.id, r.page): [(f.id, f.title, f.imdb_rating, f.roles) for f in r.films] for r in docs.person_filmographies(cat, 2).collect()}
    empty, star, night = (F3, "Empty Room", 0.0), (F1, "Star Road", 8.6), (F4, "night shift", 5.0)
    assert got == {
        (P1, 0): [(*empty, ["actor", "writer"]), (*star, ["actor"])], (P1, 1): [(*night, ["actor"])],
        (P2, 0): [(*star, ["actor", "director"])], (uid(14), 0): [],
        (P3, 0): [(*star, ["writer"]), (F2, "Звёздные дороги", None, ["director"])],
    }


DELETIONS = [
    (F1.upper(), "film_work", ts(D3)), (G2, "genre", ts(D2)), (P3, "person", ts(D3)), (P3, "person", ts(D3)),
    (P1, "person", ts("2023-01-01 00:00:00")), (uid(99), "genre", ts(D3)), ("n/a", "person", ts(D3)),
]


def living_documents(spark, cat):
    """A rebuild without what DELETIONS deletes, by collection."""
    ids = {"film_work": [F1], "genre": [G2], "person": [P3]}
    rest = cat.without({t: spark.createDataFrame([(i,) for i in x], "id string") for t, x in ids.items()})
    return {"movies": docs.movie_documents(rest), "genres": docs.genre_documents(rest), "persons": docs.person_documents(rest)}


def test_deleted_documents_stay_deleted(spark, scratch):
    """Whatever round or rebuild follows the deletions."""
    cat = open_catalogue(spark, write_tables(spark, f"{scratch}/in", catalogue_rows()))
    log = spark.createDataFrame(DELETIONS, "id string, tbl string, deleted_at timestamp")
    links = spark.createDataFrame([(uid(31), "person_film_work", None, F1, ts(D3)), (uid(35), "person_film_work", F2, None, ts(D3))],
                                  "id string, tbl string, old_film_work_id string, film_work_id string, changed_at timestamp")
    ws = sync.Workspace(spark, f"{scratch}/ws")
    want = {name: rows(df.select(*DOCUMENTS[name].names)) for name, df in living_documents(spark, cat).items()}
    sync.rebuild_all(spark, cat, f"{ws.root}/collections")
    for step in (
        lambda: sync.sync_deletions(ws, cat, log, 1),
        lambda: sync.sync_round(ws, cat, 2),
        lambda: sync.sync_link_changes(ws, cat, links, 3),
        lambda: sync.sync_all_changes(ws, cat, links, log, 4),
        lambda: sync.rebuild_all(spark, ws.remaining(cat), f"{scratch}/new"),
    ):
        step()
        assert {name: rows(ws.collection(name).current()) for name in DOCUMENTS} == want
    assert rows(sync.Collection(spark, f"{scratch}/new/movies", DOCUMENTS["movies"]).current()) == want["movies"]


def test_load_and_index(spark, scratch):
    """Documents show what the load stored: first rows, and no second Ann Lee."""
    data = catalogue_rows()
    data["person"].append((uid(15), "Ann Lee", ts(D1), ts(D3)))
    data["person_film_work"].append((uid(51), uid(15), F3, "actor", None))
    scan = SnapshotScan(spark, write_tables(spark, f"{scratch}/in", data))
    ws, store = sync.Workspace(spark, f"{scratch}/ws"), Store(spark, f"{scratch}/store")
    time = F.lit(D2).cast("timestamp")
    for inserted in (4 + 2 + 4 + 4 + 5, 0):
        report = sync.load_and_index(ws, scan, store, time)
        assert report.agg(F.sum("inserted")).first()[0] == inserted
        films = {r.id: (r.title, r.genre, [p.id for p in r.actors]) for r in ws.collection("movies").current().collect()}
        assert films == {F1: ("Star Road", ["Action", "Sci-Fi"], [P1, P2]), F2: ("Звёздные дороги", ["Action"], []), F3: ("Empty Room", [], []), F4: ("night shift", ["Sci-Fi"], [])}
        assert {r.id for r in ws.collection("persons").current().collect()} == {P1, P2, P3, uid(14)}
        assert {r.modified for r in ws.cursor_log().read().collect()} == {ts(D2)} and ws.cursor_log().read().count() == 5


def test_jobs_return_whole_results(spark, data_dir):
    root = f"{data_dir}/odd"
    credits = jobs.merge_duplicate_persons(spark, root)
    assert credits.select("full_name").distinct().count() == credits.select("person_id").distinct().count()
    pages = jobs.person_filmographies(spark, root).select("id", F.explode("films").alias("film"))
    flat = pages.select("film.id", F.col("id").alias("person"), F.explode("film.roles"))
    assert rows(flat) == rows(jobs.film_credits(spark, root).where("person_id IS NOT NULL").select("film_id", "person_id", "role"))
