"""Search documents built from the catalogue view.

``movie_documents`` aggregates each link table by film first and joins the
two small per-film aggregates to the films afterwards.  Joining credits and
genres to films before aggregating would multiply every film's credits by
its genres; aggregating first keeps each shuffle proportional to one link
table.  Arrays are sorted in binary order so documents are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstack.functions.ranking import global_rank
from filmstack.operators.catalogue import Catalogue
from filmstack.operators.changes import PAGE_SIZE
from filmstack.session import materialize
from filmstack.specs import PERSON_OBJECT


def empty_names() -> Column:
    return F.array().cast("array<string>")


def empty_people() -> Column:
    return F.array().cast(f"array<{PERSON_OBJECT}>")


def person_object(person_id: Column, name: Column) -> Column:
    """The {id, name} object of a person inside movie documents."""
    return F.struct(person_id.alias("id"), name.alias("name"))


def _credits() -> Column:
    """All different credits of a group.  One set holds every name once, so it is
    far smaller than a set for each list."""
    return F.collect_set(F.struct("role", F.col("person_id").alias("id"), F.col("full_name").alias("name")))


def _held(role: str) -> Column:
    return F.filter("credits", lambda c: c["role"] == role)


def _names(role: str) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(F.transform(_held(role), lambda c: c["name"]))))


def _people(role: str) -> Column:
    return F.sort_array(F.array_distinct(F.transform(_held(role), lambda c: person_object(c["id"], c["name"]))))


def null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def credit_lists(credits: DataFrame) -> DataFrame:
    """Per film: the three name lists and the two object lists, [] for a
    role nobody holds."""
    return credits.groupBy("film_work_id").agg(_credits().alias("credits")).select(
        "film_work_id",
        _names("director").alias("director"),
        _names("actor").alias("actors_names"),
        _names("writer").alias("writers_names"),
        _people("actor").alias("actors"),
        _people("writer").alias("writers"),
    )


def genre_lists(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("film_work_id").agg(F.sort_array(F.collect_set("name")).alias("genre"))


def movie_projection(films: DataFrame) -> DataFrame:
    """Document fields of the film itself; audit columns and type dropped."""
    return films.select("id", F.col("rating").alias("imdb_rating"), "title", "description")


def assemble_movies(films: DataFrame, credits: DataFrame, tagged: DataFrame) -> DataFrame:
    """One movie document per film from the view's films, credits (with
    names) and genre tags (with names)."""
    c = credit_lists(credits)
    g = genre_lists(tagged)
    docs = (
        movie_projection(films)
        .join(c, F.col("id") == c.film_work_id, "left")
        .drop("film_work_id")
        .join(g, F.col("id") == g.film_work_id, "left")
        .drop("film_work_id")
    )
    return docs.select(
        "id",
        "imdb_rating",
        F.coalesce("genre", empty_names()).alias("genre"),
        "title",
        "description",
        F.coalesce("director", empty_names()).alias("director"),
        null_if_empty(F.col("actors_names")).alias("actors_names"),
        null_if_empty(F.col("writers_names")).alias("writers_names"),
        F.coalesce("actors", empty_people()).alias("actors"),
        F.coalesce("writers", empty_people()).alias("writers"),
    )


def movie_documents(cat: Catalogue) -> DataFrame:
    """Nested movie documents for every film of the catalogue view."""
    return assemble_movies(cat.films, cat.credits(), cat.tagged())


def movie_documents_for(cat: Catalogue, film_ids: DataFrame) -> DataFrame:
    """Documents of the films in ``film_ids`` (column ``id``) only, equal to
    the full build's rows for them.  The id set is pushed into the films and
    both link tables, so only affected films' links are shuffled."""
    ids = film_ids.select("id").distinct()
    films = cat.films.join(ids, "id", "left_semi")
    link_ids = ids.withColumnRenamed("id", "film_work_id")
    credits = cat.credits().join(link_ids, "film_work_id", "left_semi")
    tagged = cat.tagged().join(link_ids, "film_work_id", "left_semi")
    return assemble_movies(films, credits, tagged)


def film_credits(cat: Catalogue) -> DataFrame:
    """Each film with each distinct (person, role) credit; a film without
    credits gives one row of NULLs."""
    credits = cat.credits().dropDuplicates(["film_work_id", "person_id", "role"])
    films = cat.films.select(F.col("id").alias("film_id"))
    return films.join(
        credits, films.film_id == credits.film_work_id, "left"
    ).select("film_id", "person_id", "full_name", "role")


def film_genres(cat: Catalogue) -> DataFrame:
    """Each film with each distinct linked genre; NULLs when it has none."""
    tagged = cat.tagged().dropDuplicates(["film_work_id", "genre_id"])
    films = cat.films.select(F.col("id").alias("film_id"))
    return films.join(tagged, films.film_id == tagged.film_work_id, "left").select(
        "film_id", "genre_id", "name"
    )


def genre_names(cat: Catalogue) -> DataFrame:
    g = genre_lists(cat.tagged())
    films = cat.films.select(F.col("id").alias("film_id"))
    return films.join(g, films.film_id == g.film_work_id, "left").select(
        "film_id", F.coalesce("genre", empty_names()).alias("genre")
    )


def names_by_role(cat: Catalogue) -> DataFrame:
    """Distinct names per role; NULL when nobody holds the role."""
    per_film = cat.credits().groupBy("film_work_id").agg(_credits().alias("credits")).select(
        "film_work_id", _names("actor").alias("a"), _names("writer").alias("w"), _names("director").alias("d")
    )
    films = cat.films.select(F.col("id").alias("film_id"))
    return films.join(per_film, films.film_id == per_film.film_work_id, "left").select(
        "film_id",
        null_if_empty(F.col("a")).alias("actors_names"),
        null_if_empty(F.col("w")).alias("writers_names"),
        null_if_empty(F.col("d")).alias("directors_names"),
    )


def people_by_role(cat: Catalogue) -> DataFrame:
    per_film = cat.credits().groupBy("film_work_id").agg(_credits().alias("credits")).select(
        "film_work_id", _people("actor").alias("actors"), _people("writer").alias("writers")
    )
    films = cat.films.select(F.col("id").alias("film_id"))
    return films.join(per_film, films.film_id == per_film.film_work_id, "left").select(
        "film_id",
        F.coalesce("actors", empty_people()).alias("actors"),
        F.coalesce("writers", empty_people()).alias("writers"),
    )


def after_cursor(df: DataFrame, cursor) -> DataFrame:
    """Rows with ``modified`` strictly after ``cursor``; every row when the
    cursor is None."""
    if cursor is None:
        return df
    return df.where(F.col("modified") > F.lit(cursor).cast("timestamp"))


def genre_documents(cat: Catalogue, cursor=None) -> DataFrame:
    return after_cursor(cat.genres, cursor).select("id", "name", "description")


def person_documents(cat: Catalogue, cursor=None) -> DataFrame:
    return after_cursor(cat.persons, cursor).select("id", "full_name")


def person_objects(cat: Catalogue) -> DataFrame:
    return cat.persons.select(
        "id", person_object(F.col("id"), F.col("full_name")).alias("person")
    )


LIST_FIELDS = ("genre", "director", "actors_names", "writers_names", "actors", "writers")


def list_field_states(docs: DataFrame) -> DataFrame:
    """Per document and list field: 'null', 'empty' or 'filled'."""
    def state(c: str) -> Column:
        return (
            F.when(F.col(c).isNull(), "null")
            .when(F.size(c) == 0, "empty")
            .otherwise("filled")
        )

    pairs = F.array(*[F.struct(F.lit(c).alias("field"), state(c).alias("state")) for c in LIST_FIELDS])
    return docs.select("id", F.inline(pairs))


def person_filmographies(cat: Catalogue, page_size: int = PAGE_SIZE) -> DataFrame:
    """The films of every person in pages by exact title, ties by film id: id, page
    (from 0), full_name, films.  A person without credits has one empty page.

    All credits are ranked together and pages cut by rank, so a person with a tenth
    of all credits is spread over many tasks."""
    titles = cat.films.select(F.col("id").alias("film_work_id"), "title", "rating")
    roles = cat.person_links().groupBy("person_id", "film_work_id").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    credits = roles.join(titles, "film_work_id").join(cat.persons.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    ranked = global_rank(credits, [F.col("person_id"), F.col("title"), F.col("film_work_id")])
    firsts = ranked.groupBy("person_id").agg(F.min("rank").alias("first"))
    film = F.struct(F.col("film_work_id").alias("id"), "title", F.col("rating").alias("imdb_rating"), "roles")
    page = F.floor((F.col("rank") - F.col("first")) / page_size).cast("int").alias("page")
    pages = ranked.join(firsts, "person_id").groupBy("person_id", page).agg(F.array_sort(F.collect_list(F.struct("rank", film.alias("film")))).alias("films"))
    persons = cat.persons.select("id", "full_name")
    none = F.array().cast("array<struct<id:string,title:string,imdb_rating:double,roles:array<string>>>")
    return persons.join(pages, persons["id"] == pages["person_id"], "left").select(
        "id", F.coalesce("page", F.lit(0)).alias("page"), "full_name", F.coalesce("films.film", none).alias("films")
    )


def credit_concentration(cat: Catalogue, k: int = 100) -> DataFrame:
    """The k persons holding the most distinct credits of the catalogue view:
    rank, person_id, full_name, credits, films and share of all credits.
    A large share for one person warns that joins and aggregates on
    ``person_id`` need skew handling.  Only the grand total (one number)
    reaches the driver; ranking is a top-k."""
    credits = cat.credits().select("film_work_id", "person_id", "full_name", "role").distinct()
    films = cat.films.select(F.col("id").alias("film_work_id"))
    credits = credits.join(films, "film_work_id", "left_semi")
    per_person = credits.groupBy("person_id", "full_name").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("film_work_id").alias("films")
    )
    # Written once: the total and the ranking both read it.
    per_person = materialize(per_person, "credits-per-person")
    total = per_person.agg(F.sum("credits")).first()[0] or 0
    order = [F.col("credits").desc(), F.col("person_id").asc()]
    top = per_person.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int").alias("rank"),
        "person_id",
        "full_name",
        "credits",
        "films",
        (F.col("credits") / F.lit(max(total, 1))).alias("share"),
    )
