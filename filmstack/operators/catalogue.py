"""The catalogue view every document and change job reads.

Rows that fail validation are dropped, ids and references are compared in
canonical form, and of entity rows sharing an id the newest version wins:
latest ``modified`` (NULL oldest), then the last in source order.  Links
keep only references to entities of the view.

Newest-version selection is a grouped ``max_by``, which Spark combines on the
map side, so a hot id never gathers all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstack.operators.validation import canonicalize, conform, valid_rows
from filmstack.sources.snapshot import POSITION, SnapshotScan
from filmstack.specs import ENTITY_TABLES, TABLES


def newest_per_id(df: DataFrame) -> DataFrame:
    """One row per ``id``: latest ``modified`` (NULL oldest), then last in
    source order."""
    payload = [c for c in df.columns if c != "id"]
    return (
        df.groupBy("id")
        .agg(
            F.max_by(
                F.struct(*payload), F.struct(F.col("modified"), F.col(POSITION))
            ).alias("_v")
        )
        .select("id", "_v.*")
    )


class Catalogue:
    """Lazily built views over one snapshot.

    ``relax`` lifts named validation rules per table (for example to let
    films whose only failure is a NULL title through).  ``sources`` replaces
    raw tables, e.g. with a link table restricted by the caller.
    """

    def __init__(self, scan: SnapshotScan, relax: dict | None = None,
                 sources: dict[str, DataFrame] | None = None):
        self.scan = scan
        self.spark = scan.spark
        self.relax = {k: frozenset(v) for k, v in (relax or {}).items()}
        self.sources = dict(sources or {})
        self._cache: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self.sources:
            self.sources[table] = self.scan.raw(table)
        return self.sources[table]

    def valid(self, table: str) -> DataFrame:
        """Valid rows, canonical ids, declared columns plus audit columns and
        source position; repeats stay."""
        key = f"valid:{table}"
        if key not in self._cache:
            df = valid_rows(self.raw(table), table, self.relax.get(table, frozenset()))
            extra = ("created", "modified", POSITION) if TABLES[table].entity else (POSITION,)
            self._cache[key] = conform(canonicalize(df, table), table, keep=extra)
        return self._cache[key]

    def entity(self, table: str) -> DataFrame:
        """The view of an entity table: one newest valid row per id."""
        assert table in ENTITY_TABLES
        key = f"view:{table}"
        if key not in self._cache:
            self._cache[key] = newest_per_id(self.valid(table))
        return self._cache[key]

    def without(self, removed: dict[str, DataFrame]) -> Catalogue:
        """This catalogue without the entities in ``removed[table]`` (column
        ``id``).  Documents built from it lose their links to them as well."""
        rest = Catalogue(self.scan, self.relax, self.sources)
        for table, ids in removed.items():
            rest._cache[f"view:{table}"] = self.entity(table).join(ids.select("id"), "id", "left_anti")
        return rest

    def with_links(self, links: dict[str, DataFrame]) -> Catalogue:
        """This catalogue with other link rows, which must be valid."""
        other = Catalogue(self.scan, self.relax, self.sources)
        other._cache = self._cache | {f"valid:{table}": rows for table, rows in links.items()}
        return other

    @property
    def films(self) -> DataFrame:
        return self.entity("film_work")

    @property
    def genres(self) -> DataFrame:
        return self.entity("genre")

    @property
    def persons(self) -> DataFrame:
        return self.entity("person")

    def person_links(self) -> DataFrame:
        """Valid credit rows (film_work_id, person_id, role), repeats kept."""
        return self.valid("person_film_work").select("film_work_id", "person_id", "role")

    def genre_links(self) -> DataFrame:
        """Valid genre link rows (film_work_id, genre_id), repeats kept."""
        return self.valid("genre_film_work").select("film_work_id", "genre_id")

    def credits(self) -> DataFrame:
        """Credits whose person is in the view, with the person's name:
        film_work_id, person_id, full_name, role.  Repeats kept."""
        persons = self.persons.select(F.col("id").alias("person_id"), "full_name")
        return self.person_links().join(persons, "person_id")

    def tagged(self) -> DataFrame:
        """Genre links whose genre is in the view, with the genre name:
        film_work_id, genre_id, name.  Repeats kept.  The join strategy is
        left to adaptive execution, which broadcasts the genre view when its
        measured size is under the broadcast threshold and shuffles it
        otherwise."""
        genres = self.genres.select(F.col("id").alias("genre_id"), "name")
        return self.genre_links().join(genres, "genre_id")


def open_catalogue(spark, root: str, **kwargs) -> Catalogue:
    return Catalogue(SnapshotScan(spark, root), **kwargs)
