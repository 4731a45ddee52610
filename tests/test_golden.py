"""A hand-built catalogue with odd rows, and the documents it must give."""

import pytest

from filmstack import jobs
from filmstack.operators import changes
from filmstack.operators.catalogue import open_catalogue
from tests.helpers import rows, ts, uid, write_tables

F1, F2, F3, F4, F5 = (uid(i) for i in (1, 2, 3, 4, 5))
P1, P2, P3, P4 = (uid(i) for i in (11, 12, 13, 14))
G1, G2 = uid(21), uid(22)
D1, D2, D3 = "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"


def catalogue_rows(cursor=None):
    # Made-up catalogue rows for the tests.
    film = [
        (F1, "Star Road", "Two pilots", None, 8.6, "movie", ts(D1), ts(D1)),
        (F2.upper(), "Звёздные дороги", None, None, None, "tv_show", ts(D1), ts(D2)),
        (F3, "Empty Room", None, None, 0.0, "movie", ts(D1), ts(D2)),
        (F4, "night shift", None, None, 5.0, "movie", ts(D1), ts(D1)),
        ("{" + F4 + "}", "night shift (newer)", None, None, 5.0, "movie", ts(D1), None),
        (F5, None, None, None, 1.0, "movie", ts(D1), ts(D1)),
        ("n/a", "Not a film", None, None, 1.0, "movie", ts(D1), ts(D1)),
    ]
    person = [
        (P1, "Zoe Adams", ts(D1), ts(D1)),
        (P2, "Ann Lee", ts(D1), ts(D3)),
        (P3, "Иван Петров", ts(D1), ts(D1)),
        (P4, "No Credits", ts(D1), ts("2024-01-04 00:00:00")),
    ]
    genre = [(G1, "Sci-Fi", "Space", ts(D1), ts(D1)), (G2, "Action", None, ts(D1), ts(D3))]
    pfw = [
        (uid(31), P1, F1, "actor", None), (uid(32), P2, F1, "actor", None),
        (uid(33), P2, F1, "director", None), (uid(34), P3, F1, "writer", None),
        (uid(35), P3, F2, "director", None), (uid(36), P1, F4, "producer", None),
        (uid(37), P1.upper(), F1, "actor", None), (uid(38), P2, F5, "actor", None),
    ]
    gfw = [
        (uid(41), G1, F1, None), (uid(42), G2, F1, None), (uid(43), G2, F2, None),
        (uid(44), G1, F4, None), (uid(45), None, F4, None), (uid(46), G1, uid(99), None),
    ]
    log = [] if cursor is None else [
        (k, ts(cursor), ts("2024-02-01 00:00:00"))
        for k in ("film_work_modified", "genre_modified", "person_modified")
    ]
    return {"film_work": film, "person": person, "genre": genre,
            "person_film_work": pfw, "genre_film_work": gfw, "sync_state": log}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, root, catalogue_rows())


def test_movie_documents(spark, golden):
    got = {r["id"]: r.asDict(recursive=True) for r in jobs.movie_documents(spark, golden).collect()}
    assert set(got) == {F1, F2, F3, F4}
    f1 = got[F1]
    assert f1["genre"] == ["Action", "Sci-Fi"]
    assert f1["director"] == ["Ann Lee"]
    assert f1["actors_names"] == ["Ann Lee", "Zoe Adams"]
    assert f1["writers_names"] == ["Иван Петров"]
    assert f1["actors"] == [{"id": P1, "name": "Zoe Adams"}, {"id": P2, "name": "Ann Lee"}]
    assert f1["writers"] == [{"id": P3, "name": "Иван Петров"}]
    f2 = got[F2]
    assert (f2["genre"], f2["director"], f2["actors_names"], f2["writers_names"], f2["actors"], f2["writers"]) == (
        ["Action"], ["Иван Петров"], None, None, [], []
    )
    f3 = got[F3]
    assert (f3["genre"], f3["director"], f3["actors_names"], f3["actors"], f3["imdb_rating"]) == ([], [], None, [], 0.0)
    f4 = got[F4]
    # The newest version is the one with a modified stamp; the producer
    # credit and the link with a NULL genre are ignored.
    assert (f4["title"], f4["genre"], f4["director"], f4["actors"]) == ("night shift", ["Sci-Fi"], [], [])
    assert got[F2]["imdb_rating"] is None


@pytest.mark.parametrize(
    "cursor, films",
    [
        (None, {F1, F2, F3, F4}),
        (D1, {F1, F2, F3}),
        (D2, {F1, F2}),
        (D3, set()),
    ],
)
def test_affected_films(spark, tmp_path, cursor, films):
    root = write_tables(spark, str(tmp_path), catalogue_rows(cursor))
    got = {r["film_id"] for r in jobs.affected_films(spark, root).collect()}
    assert got == films
    docs = {r["id"] for r in jobs.restrict_to_ids(spark, root).collect()}
    assert docs == films


def test_restrict_equals_full_build_filtered(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), catalogue_rows(D1))
    full = jobs.movie_documents(spark, root)
    part = jobs.restrict_to_ids(spark, root)
    assert rows(part) == rows(full.join(part.select("id"), "id", "left_semi"))


def test_high_water_mark_and_pages(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), catalogue_rows(D1))
    hwm = {r["key"]: r["modified"] for r in jobs.high_water_mark(spark, root).collect()}
    assert hwm["film_work_modified"] == ts(D2)
    assert hwm["genre_modified"] == ts(D3)
    # No genres_table cursor: every genre counts.
    assert hwm["genres_table"] == ts(D3)
    page = jobs.change_page(spark, root, offset=0, limit=1).collect()
    assert [(r["rank"], r["id"], r["page_max"]) for r in page] == [(1, F2, ts(D2))]
    assert jobs.change_page(spark, root, offset=5, limit=1).count() == 0
    cat = open_catalogue(spark, root)
    pages = changes.paged_changes(cat, changes.cursor_values(spark.read.parquet(f"{root}/sync_state.parquet")), 1)
    films = sorted((r["page"], r["id"]) for r in pages.collect() if r["tbl"] == "film_work")
    assert films == [(0, F2), (1, F3)]


def test_validate_rows_reasons(spark, golden):
    got = {(r["tbl"], r["id"]): r["reasons"] for r in jobs.validate_rows(spark, golden).collect()}
    assert got[("film_work", F5)] == ["title"]
    assert got[("film_work", "n/a")] == ["id"]
    assert got[("person_film_work", uid(36))] == ["role"]
    assert got[("genre_film_work", uid(45))] == ["genre_id"]
    assert len(got) == 4


def test_orphans_and_uniques(spark, golden):
    orphans = {(r["tbl"], r["col"], r["ref"]) for r in jobs.orphan_links(spark, golden).collect()}
    assert orphans == {("genre_film_work", "film_work_id", uid(99)), ("person_film_work", "film_work_id", F5)}
    uniques = {(r["constraint"], r["key_value"], r["rows"]) for r in jobs.unique_violations(spark, golden).collect()}
    assert ("film_work.id", F4, 2) in uniques
    assert ("person_film_work.film_work_id,person_id,role", f"{F1}|{P1}|actor", 2) in uniques
