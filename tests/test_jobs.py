"""Jobs over the hand-built catalogue of ``test_golden``, with exact rows."""

import json

import pytest
from pyspark.sql import functions as F

from filmstack import jobs
from filmstack.plans import sync
from filmstack.operators.catalogue import open_catalogue
from filmstack.sources.collections import Collection
from filmstack.specs import GENRES
from tests.helpers import rows, ts, uid, write_tables
from tests.test_golden import D1, D2, D3, F1, F2, F3, F4, G1, G2, P1, P2, P3, P4, catalogue_rows


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up requests and link changes beside the made-up catalogue.
    folder = write_tables(spark, str(tmp_path_factory.mktemp("jobs")), catalogue_rows(D2) | {
        "search_queries": [
            (i, ts(D1), collection, text, None, None, None, None, None, None, None)
            for i, collection, text in [
                (1, "movies", "STAR star"), (1, "movies", "STAR star"), (2, "movies", "star"), (3, "movies", "nowhere"),
                (4, "movies", None), (5, "movies", "the"), (6, "genres", "space"), (7, "shops", "star"),
            ]
        ],
    })
    changes = [
        (uid(31), "person_film_work", F1.upper(), F1, ts(D1)),
        (uid(44), "genre_film_work", F4, F3, ts(D3)),
        (uid(44), "genre_film_work", F4, F3, ts(D3)),
        (uid(50), "genre_film_work", uid(98), None, ts(D3)),
        (uid(51), "genre_film_work", "n/a", None, ts("2024-01-05 00:00:00")),
    ]
    schema = "id string, tbl string, old_film_work_id string, film_work_id string, changed_at timestamp"
    spark.createDataFrame(changes, schema).write.parquet(f"{folder}/link_changes.parquet")
    return folder


def test_flat_rounds_and_reports(spark, root):
    # The log holds no cursor of these two collections.
    assert rows(jobs.sync_genres(spark, root)) == [(G1, "Sci-Fi", "Space"), (G2, "Action", None)]
    assert rows(jobs.sync_persons(spark, root)) == [
        (P1, "Zoe Adams"), (P2, "Ann Lee"), (P3, "Иван Петров"), (P4, "No Credits"),
    ]
    assert rows(jobs.load_report(spark, root)) == [("genres", 2, 0), ("movies", 4, 0), ("persons", 4, 0)]
    ids = {("movies", i) for i in (F1, F2, F3, F4)} | {("genres", i) for i in (G1, G2)} | {("persons", i) for i in (P1, P2, P3, P4)}
    assert set(rows(jobs.rebuild_all_documents(spark, root))) == ids


def test_words(spark, root):
    tokens = {(r.id, r.field, r.pos, r.token) for r in jobs.remove_stopwords(spark, root).collect()}
    assert {t for t in tokens if t[0] == F1} == {
        (F1, "title", 0, "star"), (F1, "title", 1, "road"), (F1, "description", 0, "two"), (F1, "description", 1, "pilots"),
    }
    frequency = {(r.collection, r.field, r.term): r.df for r in jobs.term_document_frequency(spark, root).collect()}
    assert frequency["movies", "title", "star"] == 1 and frequency["movies", "actors.name", "lee"] == 1
    sizes = {(r.collection, r.field): r.terms for r in jobs.approx_vocabulary_size(spark, root).collect()}
    assert sizes["genres", "description"] == 1
    assert jobs.approx_affected_count(spark, root).first().estimate == 2
    assert rows(jobs.search_term_demand(spark, root)) == [
        ("genres", "space", 1, 1), ("movies", "nowher", 1, 0), ("movies", "star", 2, 1), ("shops", "star", 1, 0),
    ]


def test_export_of_genres_and_persons(spark, root):
    lines = {(r.collection, r.id): r.line for r in jobs.export_genres_persons(spark, root).collect()}
    assert len(lines) == 6
    assert lines["genres", G2] == (
        f'{{"_index":"genres","_id":"{G2}","_source":{{"id":"{G2}","name":"Action","description":null}}}}'
    )
    assert json.loads(lines["persons", P3])["_source"] == {"id": P3, "full_name": "Иван Петров"}


def test_link_changes(spark, root):
    full = {r.id: r for r in jobs.movie_documents(spark, root).collect()}
    found = {r.id: r for r in jobs.link_change_sync(spark, root).collect()}
    assert found == {i: full[i] for i in (F1, F3, F4)}
    ws, cat = jobs._workspace(spark, root), open_catalogue(spark, root)
    log = spark.read.parquet(f"{root}/link_changes.parquet")
    first = sync.sync_link_changes(ws, cat, log)
    assert rows(first.cursors) == [("link_changes", ts("2024-01-05 00:00:00"))]
    assert sync.sync_link_changes(ws, cat, log).written == 0


def test_deletions(spark, root):
    # A made-up log: odd spelling, a repeat, unknown ids, and a film inserted again later.
    deletions = [
        (P1.upper(), "person", ts(D2)), (P1, "person", ts(D2)), (G2, "genre", ts(D1)), (F3, "film_work", ts(D2)),
        (F1, "film_work", ts("2023-12-01 00:00:00")), (uid(98), "person", ts(D2)), ("n/a", "genre", ts(D2)), (P2, "genre", ts(D2)),
    ]
    log = spark.createDataFrame(deletions, "id string, tbl string, deleted_at timestamp")
    log.write.mode("overwrite").parquet(f"{root}/deletions.parquet")
    left = jobs.delete_documents(spark, root)
    assert rows(left.select("collection", "id")) == sorted(
        [("movies", i) for i in (F1, F2, F4)] + [("genres", G1)] + [("persons", i) for i in (P2, P3, P4)]
    )
    movies = {r.id: r for r in left.where("collection = 'movies'").collect()}
    assert (movies[F1].genre, movies[F1].actors_names, movies[F1].director) == (["Sci-Fi"], ["Ann Lee"], ["Ann Lee"])
    assert (movies[F2].genre, movies[F2].director, movies[F4].genre) == ([], ["Иван Петров"], ["Sci-Fi"])

    # In two rounds, the second still leaves out what the first deleted.
    ws, cat = jobs._workspace(spark, root), open_catalogue(spark, root)
    sync.rebuild_all(spark, cat, f"{ws.root}/collections")
    sync.sync_deletions(ws, cat, log.where("tbl = 'genre' AND deleted_at = '2024-01-01'"))
    sync.sync_deletions(ws, cat, log)
    assert rows(sync.all_documents(ws)) == rows(left)
    before = ws.collection("movies").versions().count()
    sync.sync_deletions(ws, cat, log)
    assert ws.collection("movies").versions().count() == before


def test_lookback_takes_late_rows(spark, root):
    late = jobs.sync_late_commits(spark, root)
    assert {r.id for r in late.where("collection = 'movies'").collect()} == {F1, F2, F3, F4}
    ws = jobs._workspace(spark, root)
    sync.sync_round(ws, open_catalogue(spark, root))
    movies = sync.all_documents(ws).where("collection = 'movies'")
    assert rows(movies.select("id")) == rows(jobs.sync_movies(spark, root).select("id")) == [(F1,), (F2,)]


def test_compaction_stores_each_document_once(spark, scratch):
    coll = Collection(spark, f"{scratch}/genres", GENRES).ensure()
    for batch, name in ((1, "old"), (2, "new")):
        coll.upsert(spark.createDataFrame([(G1, name, None), (f"only-{batch}", name, None)], GENRES.ddl), batch)
    small = coll.compact(f"{scratch}/compacted")
    assert rows(small.versions().select("id", "name")) == [(G1, "new"), ("only-1", "old"), ("only-2", "new")]
    assert rows(small.current()) == rows(coll.current()) == rows(small.compact(f"{scratch}/again").versions().drop("batch"))
    assert coll.versions().where(F.col("id") == G1).count() == 2
