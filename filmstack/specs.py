"""Declared shapes of the catalogue: snapshot tables, ingest columns, stored
tables, keys, references and document collections.

Every operator is driven by these specs, so another star-shaped catalogue can
be described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ENTITY_TABLES = ("film_work", "genre", "person")
LINK_TABLES = ("genre_film_work", "person_film_work")
# Parents first: links are loaded after the entities they reference.
LOAD_ORDER = ENTITY_TABLES + LINK_TABLES

ROLES = ("actor", "director", "writer")


@dataclass(frozen=True)
class TableSpec:
    name: str
    # Columns of the snapshot table as it arrives, in order.
    snapshot: tuple[tuple[str, str], ...]
    # Columns kept at ingest, in declared order, with their types.
    ingest: tuple[tuple[str, str], ...]
    # Text columns that must not be NULL.
    required: tuple[str, ...] = ()
    # Reference columns (must be UUIDs) and the entity table they point to.
    refs: tuple[tuple[str, str], ...] = ()
    # Unique keys besides the primary key ``id``.
    unique: tuple[tuple[str, ...], ...] = ()
    # Defaults for columns a source may lack.
    defaults: tuple[tuple[str, object], ...] = ()
    # Whether the table carries created/modified audit stamps.
    entity: bool = True

    @property
    def ingest_names(self) -> list[str]:
        return [c for c, _ in self.ingest]

    @property
    def ref_names(self) -> list[str]:
        return [c for c, _ in self.refs]

    @property
    def stored(self) -> list[tuple[str, str]]:
        audit = [("created", "timestamp"), ("modified", "timestamp")]
        return list(self.ingest) + (audit if self.entity else [("created", "timestamp")])


TABLES: dict[str, TableSpec] = {
    "film_work": TableSpec(
        name="film_work",
        snapshot=(
            ("id", "string"), ("title", "string"), ("description", "string"),
            ("creation_date", "date"), ("rating", "double"), ("type", "string"),
            ("created", "timestamp"), ("modified", "timestamp"),
        ),
        ingest=(
            ("id", "string"), ("title", "string"), ("description", "string"),
            ("type", "string"), ("rating", "double"),
        ),
        required=("title", "type"),
        defaults=(("rating", 0.0), ("description", None)),
    ),
    "genre": TableSpec(
        name="genre",
        snapshot=(
            ("id", "string"), ("name", "string"), ("description", "string"),
            ("created", "timestamp"), ("modified", "timestamp"),
        ),
        ingest=(("id", "string"), ("name", "string"), ("description", "string")),
        required=("name",),
        unique=(("name",),),
        defaults=(("description", None),),
    ),
    "person": TableSpec(
        name="person",
        snapshot=(
            ("id", "string"), ("full_name", "string"),
            ("created", "timestamp"), ("modified", "timestamp"),
        ),
        ingest=(("id", "string"), ("full_name", "string")),
        required=("full_name",),
        unique=(("full_name",),),
    ),
    "genre_film_work": TableSpec(
        name="genre_film_work",
        snapshot=(
            ("id", "string"), ("genre_id", "string"), ("film_work_id", "string"),
            ("created", "timestamp"),
        ),
        ingest=(("id", "string"), ("genre_id", "string"), ("film_work_id", "string")),
        refs=(("genre_id", "genre"), ("film_work_id", "film_work")),
        unique=(("film_work_id", "genre_id"),),
        entity=False,
    ),
    "person_film_work": TableSpec(
        name="person_film_work",
        snapshot=(
            ("id", "string"), ("person_id", "string"), ("film_work_id", "string"),
            ("role", "string"), ("created", "timestamp"),
        ),
        ingest=(
            ("id", "string"), ("person_id", "string"), ("film_work_id", "string"),
            ("role", "string"),
        ),
        refs=(("person_id", "person"), ("film_work_id", "film_work")),
        unique=(("film_work_id", "person_id", "role"),),
        entity=False,
    ),
}


# Sync cursors: key -> entity table whose ``modified`` it follows.
MOVIE_CURSORS = {
    "film_work_modified": "film_work",
    "genre_modified": "genre",
    "person_modified": "person",
}
FLAT_CURSORS = {"genres_table": "genre", "persons_table": "person"}
# Follows the log of link changes.
LINK_CURSOR = "link_changes"
# Follows the log of deletions.
DELETION_CURSOR = "deletions"
CURSOR_TABLES = {**MOVIE_CURSORS, **FLAT_CURSORS}


@dataclass(frozen=True)
class DocumentSpec:
    collection: str
    # Top-level fields, in order, with Spark types.
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    # Lists of objects and the fields each object declares / requires.
    object_lists: tuple[str, ...] = ()
    object_fields: tuple[str, ...] = ()
    object_required: tuple[str, ...] = ()
    # Text fields analysed for search; ``a.b`` names a field inside objects.
    text_fields: tuple[str, ...] = field(default=())

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.fields)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


PERSON_OBJECT = "struct<id:string,name:string>"

MOVIES = DocumentSpec(
    collection="movies",
    fields=(
        ("id", "string"), ("imdb_rating", "double"), ("genre", "array<string>"),
        ("title", "string"), ("description", "string"),
        ("director", "array<string>"), ("actors_names", "array<string>"),
        ("writers_names", "array<string>"),
        ("actors", f"array<{PERSON_OBJECT}>"), ("writers", f"array<{PERSON_OBJECT}>"),
    ),
    required=("id", "title", "genre"),
    object_lists=("actors", "writers"),
    object_fields=("id", "name"),
    object_required=("id", "name"),
    text_fields=(
        "title", "description", "director", "actors_names", "writers_names",
        "actors.name", "writers.name",
    ),
)
GENRES = DocumentSpec(
    collection="genres",
    fields=(("id", "string"), ("name", "string"), ("description", "string")),
    required=("id", "name"),
    text_fields=("name", "description"),
)
PERSONS = DocumentSpec(
    collection="persons",
    fields=(("id", "string"), ("full_name", "string")),
    required=("id", "full_name"),
    text_fields=("full_name",),
)
DOCUMENTS = {d.collection: d for d in (MOVIES, GENRES, PERSONS)}


# A logged search request.
REQUEST_SCHEMA = (
    "query_id bigint, issued_at timestamp, collection string, text string, "
    "genre string, min_rating double, max_rating double, person_id string, "
    "person_role string, sort string, size int"
)
