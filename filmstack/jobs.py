"""Ready-to-run jobs over a catalogue folder.

Every function takes a SparkSession and the folder holding the snapshot
tables (``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that
persist data write below ``spark.checkpoint.dir`` (see ``session.work_area``)
and return what they read back from the written tables.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.functions.ids import canonical_uuid as canon
from filmstack.operators import analysis, answers, changes, constraints, relevance, search
from filmstack.operators import documents as docs
from filmstack.operators.catalogue import Catalogue, open_catalogue
from filmstack.operators.validation import conformed_valid, quality_report, validate_rows as _validate
from filmstack.plans import sync
from filmstack.plans.merge import merge_duplicate_persons as _merge_persons
from filmstack.plans.migrate import migrate_snapshot as _migrate
from filmstack.session import configure, materialize, work_area
from filmstack.sources.export import bulk_index_lines, write_lines
from filmstack.sources.links import LinkFiles
from filmstack.sources.pages import ChangePages
from filmstack.sources.snapshot import SnapshotScan, table_path
from filmstack.sources.store import Store
from filmstack.specs import GENRES, LOAD_ORDER, MOVIES, PERSONS, TABLES

# Batch time stamped on rows by the load jobs unless the caller passes one.
DEFAULT_BATCH_TIME = "2024-01-01 00:00:00"


def _cat(spark: SparkSession, root: str, **kw) -> Catalogue:
    configure(spark)
    return open_catalogue(spark, root, **kw)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "sync_state"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "search_queries"))


def _cursors(spark: SparkSession, root: str) -> dict:
    return changes.cursor_values(_log(spark, root))


# Documents ---------------------------------------------------------------

def movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested search document per valid film."""
    return docs.movie_documents(_cat(spark, root))


def film_credits(spark: SparkSession, root: str) -> DataFrame:
    return docs.film_credits(_cat(spark, root))


def film_genres(spark: SparkSession, root: str) -> DataFrame:
    return docs.film_genres(_cat(spark, root))


def genre_names(spark: SparkSession, root: str) -> DataFrame:
    return docs.genre_names(_cat(spark, root))


def names_by_role(spark: SparkSession, root: str) -> DataFrame:
    return docs.names_by_role(_cat(spark, root))


def people_by_role(spark: SparkSession, root: str) -> DataFrame:
    return docs.people_by_role(_cat(spark, root))


def movie_projection(spark: SparkSession, root: str) -> DataFrame:
    return docs.movie_projection(_cat(spark, root).films)


def person_filmographies(spark: SparkSession, root: str) -> DataFrame:
    """Every person's films in pages, as a person's page shows them."""
    return docs.person_filmographies(_cat(spark, root))


def person_object(spark: SparkSession, root: str) -> DataFrame:
    return docs.person_objects(_cat(spark, root))


def empty_if_null(spark: SparkSession, root: str) -> DataFrame:
    return docs.list_field_states(docs.movie_documents(_cat(spark, root)))


def genre_documents(spark: SparkSession, root: str, cursor: str | None = None) -> DataFrame:
    return docs.genre_documents(_cat(spark, root), cursor)


def person_documents(spark: SparkSession, root: str, cursor: str | None = None) -> DataFrame:
    return docs.person_documents(_cat(spark, root), cursor)


# Changes -----------------------------------------------------------------

def current_cursors(spark: SparkSession, root: str) -> DataFrame:
    return changes.current_cursors(_log(spark, root))


def changed_since(spark: SparkSession, root: str, lookback: timedelta | None = None) -> DataFrame:
    return changes.changed_since(_cat(spark, root), _cursors(spark, root), lookback)


def films_by_person(spark: SparkSession, root: str) -> DataFrame:
    return changes.films_by_person(_cat(spark, root), _cursors(spark, root))


def films_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return changes.films_by_genre(_cat(spark, root), _cursors(spark, root))


def affected_films(spark: SparkSession, root: str) -> DataFrame:
    return changes.affected_films(_cat(spark, root), _cursors(spark, root))


def restrict_to_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the affected films only."""
    cat = _cat(spark, root)
    affected = changes.affected_films(cat, _cursors(spark, root)).select(F.col("film_id").alias("id"))
    return docs.movie_documents_for(cat, affected)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return changes.high_water_marks(_cat(spark, root), _cursors(spark, root))


def order_by_modified(spark: SparkSession, root: str) -> DataFrame:
    return changes.order_by_modified(_cat(spark, root).films)


def change_page(spark: SparkSession, root: str, offset: int = 0, limit: int = changes.PAGE_SIZE) -> DataFrame:
    cat = _cat(spark, root)
    changed = changes.changed_entities(cat, "film_work", _cursors(spark, root).get("film_work_modified"))
    return changes.change_page(changed, offset, limit)


def last_change_page(spark: SparkSession, root: str) -> DataFrame:
    """The page of changed films that a walk through all pages ends with."""
    cat = _cat(spark, root)
    changed = changes.changed_entities(cat, "film_work", _cursors(spark, root).get("film_work_modified"))
    pages = ChangePages(spark, work_area(spark, "pages")).write(changed)
    return pages.page(max(0, pages.count() - 1))


def paged_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.paged_changes(_cat(spark, root), _cursors(spark, root))


def change_fanout(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_fanout(_cat(spark, root), _cursors(spark, root))


def approx_affected_count(spark: SparkSession, root: str) -> DataFrame:
    return changes.affected_count_estimate(_cat(spark, root), _cursors(spark, root))


# Validation and integrity --------------------------------------------------

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    scan = SnapshotScan(spark, root)
    return {t: scan.raw(t) for t in LOAD_ORDER}


def canonical_uuid(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw id or reference spelling with its canonical form."""
    raws = _raw_tables(spark, root)
    parts = [
        df.select(F.col(c).alias("raw"))
        for t, df in raws.items()
        for c in ["id"] + TABLES[t].ref_names
        if c in df.columns
    ]
    values = reduce(DataFrame.unionByName, parts).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", canon(F.col("raw")).alias("canonical"))


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return _validate(_raw_tables(spark, root))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality_report(_validate(_raw_tables(spark, root)))


def conform_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid film rows in declared ingest form (other tables: ``conformed``)."""
    return conformed(spark, root, "film_work")


def conformed(spark: SparkSession, root: str, table: str) -> DataFrame:
    configure(spark)
    return conformed_valid(SnapshotScan(spark, root).raw(table), table)


def merge_duplicate_persons(spark: SparkSession, root: str) -> DataFrame:
    """Credits after persons with one full name were merged into the first."""
    return _merge_persons(_cat(spark, root), work_area(spark, "merged"))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    return constraints.unique_violations(_cat(spark, root))


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    return constraints.orphan_links(_cat(spark, root))


def skipped_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return constraints.skipped_conflicts(_cat(spark, root).valid("film_work"))


def stamp_insert(spark: SparkSession, root: str, batch_time: str = DEFAULT_BATCH_TIME) -> DataFrame:
    return constraints.stamp_insert(_cat(spark, root), F.lit(batch_time).cast("timestamp"))


# Sources, sinks and pipelines ---------------------------------------------

def scan_snapshot(spark: SparkSession, root: str, table: str = "film_work") -> DataFrame:
    configure(spark)
    return SnapshotScan(spark, root).full(table)


def migrate_snapshot(spark: SparkSession, root: str, batch_time: str = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load the snapshot into a new stored catalogue; per-table counts."""
    configure(spark)
    store = Store(spark, work_area(spark, "store"))
    return _migrate(spark, SnapshotScan(spark, root), store, F.lit(batch_time).cast("timestamp"))


def load_and_index(spark: SparkSession, root: str, batch_time: str = DEFAULT_BATCH_TIME) -> DataFrame:
    """All documents after the snapshot was loaded into an empty store and what was
    stored was indexed."""
    configure(spark)
    ws = sync.Workspace(spark, work_area(spark, "service"))
    sync.load_and_index(ws, SnapshotScan(spark, root), Store(spark, f"{ws.root}/store"), F.lit(batch_time).cast("timestamp"))
    return sync.all_documents(ws)


def bulk_actions(spark: SparkSession, root: str) -> DataFrame:
    """Movie documents as bulk-index lines, written as text and read back."""
    lines = bulk_index_lines(docs.movie_documents(_cat(spark, root)), MOVIES)
    return write_lines(spark, lines, work_area(spark, "bulk"))


def export_genres_persons(spark: SparkSession, root: str) -> DataFrame:
    """Genre and person documents as bulk-index lines, with a folder of text
    files for each collection."""
    cat, folder = _cat(spark, root), work_area(spark, "bulk")
    parts = []
    for spec, built in ((GENRES, docs.genre_documents(cat)), (PERSONS, docs.person_documents(cat))):
        lines = write_lines(spark, bulk_index_lines(built, spec), f"{folder}/{spec.collection}")
        parts.append(lines.select(F.lit(spec.collection).alias("collection"), "id", "line"))
    return reduce(DataFrame.unionByName, parts)


def _workspace(spark: SparkSession, root: str) -> sync.Workspace:
    return sync.Workspace(spark, work_area(spark, "sync"), seed_log=_log(spark, root))


def sync_movies(spark: SparkSession, root: str) -> DataFrame:
    """One movie round into an empty collection; the collection after it."""
    return sync.sync_movies(_workspace(spark, root), _cat(spark, root)).collection


def sync_movies_by_link_files(spark: SparkSession, root: str) -> DataFrame:
    """The same movie round on stored link files, of which it reads only the parts
    that changed entities name."""
    ws, cat = _workspace(spark, root), _cat(spark, root)
    ws.links = LinkFiles(spark, f"{ws.root}/links").build(cat)
    return sync.sync_movies(ws, cat).collection


def sync_genres(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_genres(_workspace(spark, root), _cat(spark, root)).collection


def sync_persons(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_persons(_workspace(spark, root), _cat(spark, root)).collection


def sync_round(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_round(_workspace(spark, root), _cat(spark, root))


def sync_late_commits(spark: SparkSession, root: str, lookback: timedelta = timedelta(days=30)) -> DataFrame:
    """One round of all collections that also takes rows committed late: up to
    ``lookback`` before the saved cursors.  Returns the written documents."""
    ws = _workspace(spark, root)
    sync.sync_round(ws, _cat(spark, root), lookback=lookback)
    return sync.all_documents(ws)


def link_change_sync(spark: SparkSession, root: str) -> DataFrame:
    """Movie documents rebuilt because their credits or genre links changed."""
    changed = spark.read.parquet(table_path(root, "link_changes"))
    return sync.sync_link_changes(_workspace(spark, root), _cat(spark, root), changed).collection


def delete_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that remain after the deletions log was applied to newly
    built collections."""
    ws, cat = _workspace(spark, root), _cat(spark, root)
    sync.rebuild_all(spark, cat, f"{ws.root}/collections")
    sync.sync_deletions(ws, cat, spark.read.parquet(table_path(root, "deletions")))
    return sync.all_documents(ws)


def rebuild_all_documents(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    location = work_area(spark, "rebuild")
    return sync.rebuilt_ids(spark, location, sync.rebuild_all(spark, cat, location))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    location = work_area(spark, "rebuild")
    return sync.load_report(spark, location, sync.rebuild_all(spark, cat, location))


# Text analysis and search ------------------------------------------------

def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return analysis.tokenize_fields(_cat(spark, root).films)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return analysis.remove_stopwords(tokenize(spark, root))


def stem_english(spark: SparkSession, root: str) -> DataFrame:
    return analysis.stem_english(tokenize(spark, root))


def strip_possessive(spark: SparkSession, root: str) -> DataFrame:
    return analysis.possessive_stripped(tokenize(spark, root))


def stem_russian(spark: SparkSession, root: str) -> DataFrame:
    return analysis.stem_russian(tokenize(spark, root))


def _collections(cat: Catalogue) -> dict[str, DataFrame]:
    return {
        "movies": docs.movie_documents(cat),
        "genres": docs.genre_documents(cat),
        "persons": docs.person_documents(cat),
    }


def analyze_fields(spark: SparkSession, root: str) -> DataFrame:
    return analysis.postings(_collections(_cat(spark, root)))


def analyze_queries(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return analysis.analyze_queries(_requests(spark, root))


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analysis.document_frequency(analyze_fields(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return analysis.vocabulary_size(analyze_fields(spark, root))


def search_term_demand(spark: SparkSession, root: str) -> DataFrame:
    """How often each term is searched and how many documents hold it."""
    return analysis.term_demand(_requests(spark, root), analyze_fields(spark, root))


def match_text(spark: SparkSession, root: str) -> DataFrame:
    post = materialize(analyze_fields(spark, root), "postings")
    return search.match_text(_requests(spark, root), post)


def filter_exact(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_exact(_requests(spark, root), movie_documents(spark, root))


def filter_nested(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_nested(_requests(spark, root), movie_documents(spark, root))


def sort_by_title(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return search.sort_by_title(movie_documents(spark, root), k)


def answer_search_queries(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    movies = materialize(docs.movie_documents(cat), "movies")
    post = materialize(analysis.postings({"movies": movies}), "postings")
    return answers.answer_search_queries(_requests(spark, root), movies, post)


def rank_search_results(spark: SparkSession, root: str) -> DataFrame:
    """The first result page of every text search, most relevant documents first."""
    built = {name: materialize(rows, name) for name, rows in _collections(_cat(spark, root)).items()}
    post = materialize(analysis.postings(built), "postings")
    return relevance.rank_search_results(_requests(spark, root), built, post)


def credit_concentration(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Persons with the most credits and their share of all credits."""
    return docs.credit_concentration(_cat(spark, root), k)
