"""Change detection: cursors, changed rows and the films they affect.

A cursor is a timestamp per key in an append-only log.  Cursor values are
the only data brought to the driver (one per key); they become literals, so
``modified > cursor`` is pushed into the Parquet scan and skips row groups.
The change set of an entity table is computed on its valid rows before the
newest-version step: an id's newest version is after the cursor exactly when
some valid version is, and the newest ``modified`` is the largest one.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstack.functions.ranking import global_rank, rank_small
from filmstack.operators.catalogue import Catalogue
from filmstack.specs import CURSOR_TABLES, MOVIE_CURSORS

PAGE_SIZE = 500
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def current_cursors(log: DataFrame) -> DataFrame:
    """The latest saved cursor of each key: key, modified."""
    return log.groupBy("key").agg(F.max_by("modified", "saved_at").alias("modified"))


def cursor_values(log: DataFrame, keys=tuple(CURSOR_TABLES)) -> dict[str, str | None]:
    """Current cursors of ``keys`` as UTC timestamp strings (None = no cursor).
    Only one value per key reaches the driver."""
    rows = (
        current_cursors(log.where(F.col("key").isin(*keys)))
        .select("key", F.date_format("modified", _TS_FORMAT).alias("ts"))
        .collect()
    )
    found = {r["key"]: r["ts"] for r in rows}
    return {k: found.get(k) for k in keys}


def ts_literal(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def cursor_bound(cursor: str | None, lookback: timedelta | None = None) -> Column | None:
    if cursor is None:
        return None
    bound = ts_literal(cursor)
    if lookback:
        micros = int(lookback / timedelta(microseconds=1))
        bound = bound - F.expr(f"make_dt_interval(0, 0, 0, {micros / 1_000_000:.6f})")
    return bound


def changed_entities(cat: Catalogue, table: str, cursor: str | None,
                     lookback: timedelta | None = None) -> DataFrame:
    """Ids of the view whose newest version is modified after the cursor
    (minus lookback), with that modified; every id when there is no cursor."""
    bound = cursor_bound(cursor, lookback)
    if bound is None:
        return cat.entity(table).select("id", "modified")
    rows = cat.valid(table).where(F.col("modified") > bound)
    return rows.groupBy("id").agg(F.max("modified").alias("modified"))


def changed_since(cat: Catalogue, cursors: dict, lookback: timedelta | None = None) -> DataFrame:
    """tbl, id, modified of every changed film, genre and person under the
    movie cursors."""
    parts = [
        changed_entities(cat, table, cursors.get(key), lookback).select(
            F.lit(table).alias("tbl"), "id", "modified"
        )
        for key, table in MOVIE_CURSORS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def films_linked_to(cat: Catalogue, link_table: str, ref_col: str, entity_ids: DataFrame) -> DataFrame:
    """Distinct valid films holding a valid link of ``link_table`` to any id
    in ``entity_ids``: column film_id."""
    links = cat.valid(link_table).select("film_work_id", ref_col)
    hit = links.join(entity_ids.select(F.col("id").alias(ref_col)), ref_col, "left_semi")
    # The film view has one row per id, so the semi join yields each film once.
    return cat.films.select(F.col("id").alias("film_id")).join(
        hit.select(F.col("film_work_id").alias("film_id")), "film_id", "left_semi"
    )


def films_by_person(cat: Catalogue, cursors: dict) -> DataFrame:
    changed = changed_entities(cat, "person", cursors.get("person_modified"))
    return films_linked_to(cat, "person_film_work", "person_id", changed)


def films_by_genre(cat: Catalogue, cursors: dict) -> DataFrame:
    changed = changed_entities(cat, "genre", cursors.get("genre_modified"))
    return films_linked_to(cat, "genre_film_work", "genre_id", changed)


def affected_films(cat: Catalogue, cursors: dict) -> DataFrame:
    """film_id with via_film, via_genre, via_person flags."""
    direct = changed_entities(cat, "film_work", cursors.get("film_work_modified")).select(
        F.col("id").alias("film_id")
    )
    sources = {
        "via_film": direct,
        "via_genre": films_by_genre(cat, cursors),
        "via_person": films_by_person(cat, cursors),
    }
    flags = list(sources)
    parts = [
        df.select("film_id", *[F.lit(f == name).alias(f) for f in flags])
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("film_id").agg(
        *[F.max(f).alias(f) for f in flags]
    )


def affected_count_estimate(cat: Catalogue, cursors: dict, rsd: float = 0.01) -> DataFrame:
    """Approximate number of affected films (HyperLogLog++), without the
    exact union's distinct step."""
    direct = changed_entities(cat, "film_work", cursors.get("film_work_modified")).select(
        F.col("id").alias("film_id")
    )
    ids = reduce(
        DataFrame.unionByName,
        [direct, films_by_genre(cat, cursors), films_by_person(cat, cursors)],
    )
    return ids.agg(
        F.coalesce(F.approx_count_distinct("film_id", rsd), F.lit(0)).cast("double").alias("estimate")
    )


def high_water_marks(cat: Catalogue, cursors: dict, keys=tuple(CURSOR_TABLES)) -> DataFrame:
    """key, modified: the latest modified of each key's change set, or the
    current cursor when nothing changed (NULL when neither exists)."""
    parts = []
    for key in keys:
        table = CURSOR_TABLES[key]
        cur = cursors.get(key)
        latest = changed_entities(cat, table, cur).agg(F.max("modified").alias("m"))
        fallback = ts_literal(cur) if cur is not None else F.lit(None).cast("timestamp")
        parts.append(latest.select(F.lit(key).alias("key"), F.coalesce("m", fallback).alias("modified")))
    return reduce(DataFrame.unionByName, parts)


def change_order() -> list[Column]:
    """Oldest change first, NULL modified last, ties by id."""
    return [F.col("modified").asc_nulls_last(), F.col("id").asc()]


def order_by_modified(films: DataFrame) -> DataFrame:
    """Films ranked oldest change first, NULL modified last, ties by id."""
    ranked = global_rank(films.select("id", "modified"), change_order())
    return ranked.select("rank", "id", "modified")


def change_page(changed: DataFrame, offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """Rows offset+1 .. offset+limit of the change order with the page's
    latest modified.  Planned as a top-k, never a full sort."""
    page = changed.select("id", "modified").orderBy(*change_order()).offset(offset).limit(limit)
    return (
        rank_small(page, change_order())
        .withColumn("rank", (F.col("rank") + offset).cast("bigint"))
        .withColumn("page_max", F.max("modified").over(Window.partitionBy()))
        .select("rank", "id", "modified", "page_max")
    )


def paged_changes(cat: Catalogue, cursors: dict, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every changed film, genre and person with its page number and that
    page's latest modified, as a walk of fixed-size pages would see them.
    Pages come from one distributed ranking per table, not a page loop."""
    parts = []
    for key, table in MOVIE_CURSORS.items():
        changed = changed_entities(cat, table, cursors.get(key))
        ranked = global_rank(changed, change_order())
        parts.append(
            ranked.select(
                F.lit(table).alias("tbl"),
                "id",
                ((F.col("rank") - 1) / page_size).cast("int").alias("page"),
                "modified",
            )
        )
    pages = reduce(DataFrame.unionByName, parts)
    # Each window partition is one page: at most ``page_size`` rows.
    w = Window.partitionBy("tbl", "page")
    return pages.withColumn("page_max", F.max("modified").over(w)).select(
        "tbl", "id", "page", "page_max"
    )


def change_fanout(cat: Catalogue, cursors: dict) -> DataFrame:
    """tbl, id, films: distinct valid films linked to each changed genre and
    person (0 when none)."""
    films = cat.films.select(F.col("id").alias("film_work_id"))
    parts = []
    for table, link_table, ref_col, key in (
        ("genre", "genre_film_work", "genre_id", "genre_modified"),
        ("person", "person_film_work", "person_id", "person_modified"),
    ):
        changed = changed_entities(cat, table, cursors.get(key)).select("id")
        links = (
            cat.valid(link_table)
            .select("film_work_id", F.col(ref_col).alias("id"))
            .join(changed, "id", "left_semi")
            .join(films, "film_work_id", "left_semi")
        )
        counts = links.groupBy("id").agg(F.countDistinct("film_work_id").alias("films"))
        parts.append(
            changed.join(counts, "id", "left").select(
                F.lit(table).alias("tbl"), "id", F.coalesce("films", F.lit(0)).cast("bigint").alias("films")
            )
        )
    return reduce(DataFrame.unionByName, parts)
