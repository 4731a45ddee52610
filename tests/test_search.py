"""Search and analysis jobs against brute-force Python versions on the
small tables (every request against every document)."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from filmstack import jobs
from filmstack.functions.text import TOKEN_PATTERN, analyze_word_tokens
from filmstack.operators.analysis import postings

TOKEN_RE = regex.compile(TOKEN_PATTERN)


def terms_of(text):
    if text is None:
        return []
    return analyze_word_tokens(TOKEN_RE.findall(text.lower()))


def canonical(raw):
    if raw is None:
        return None
    s = raw.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "").lower()
    if len(s) == 32 and all(c in "0123456789abcdef" for c in s):
        return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    return None


def field_values(doc, field):
    if "." in field:
        lst, attr = field.split(".")
        return [o[attr] for o in (doc[lst] or [])]
    v = doc[field]
    if isinstance(v, list):
        return v
    return [] if v is None else [v]


FIELDS = {
    "movies": ["title", "description", "director", "actors_names", "writers_names", "actors.name", "writers.name"],
    "genres": ["name", "description"],
    "persons": ["full_name"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    movies = [r.asDict(recursive=True) for r in jobs.movie_documents(spark, root).collect()]
    genres = [r.asDict() for r in jobs.genre_documents(spark, root).collect()]
    persons = [r.asDict() for r in jobs.person_documents(spark, root).collect()]
    requests = {}
    for r in spark.read.parquet(f"{root}/search_queries.parquet").collect():
        requests.setdefault(r["query_id"], r.asDict())
    return root, {"movies": movies, "genres": genres, "persons": persons}, requests


def postings_of(collections):
    out = {}
    for name, docs in collections.items():
        for d in docs:
            for f in FIELDS[name]:
                counts = Counter(t for v in field_values(d, f) if v is not None for t in terms_of(v))
                for t, n in counts.items():
                    out[(name, d["id"], f, t)] = n
    return out


def test_analyze_fields(spark, world):
    root, collections, _ = world
    got = {(r["collection"], r["id"], r["field"], r["term"]): r["tf"] for r in jobs.analyze_fields(spark, root).collect()}
    assert got == postings_of(collections)


def test_analyze_queries(spark, world):
    root, _, requests = world
    got = {r["query_id"]: r["terms"] for r in jobs.analyze_queries(spark, root).collect()}
    assert got == {q: terms_of(r["text"]) for q, r in requests.items()}


def doc_terms(collections):
    out = {}
    for (name, doc_id, _, term) in postings_of(collections):
        out.setdefault((name, doc_id), set()).add(term)
    return out


def test_match_text(spark, world):
    root, collections, requests = world
    dterms = doc_terms(collections)
    expected = {}
    for q, r in requests.items():
        if r["text"] is None:
            continue
        t = set(terms_of(r["text"]))
        docs = collections.get(r["collection"], [])
        expected[q] = sum(1 for d in docs if t & dterms.get((r["collection"], d["id"]), set()))
    got = {r["query_id"]: r["hits"] for r in jobs.match_text(spark, root).collect()}
    assert got == expected


def f32(x):
    return None if x is None else np.float32(x)


def exact_ok(r, d):
    if r["genre"] is not None and r["genre"] not in d["genre"]:
        return False
    rating = f32(d["imdb_rating"])
    for bound, cmp in ((r["min_rating"], lambda a, b: a >= b), (r["max_rating"], lambda a, b: a <= b)):
        if bound is not None and (rating is None or not cmp(rating, f32(bound))):
            return False
    return True


def nested_ok(r, d, terms):
    pid = canonical(r["person_id"])
    for o in d.get(r["person_role"], None) or []:
        if o["id"] == pid and (not terms or set(terms_of(o["name"])) & terms):
            return True
    return False


def test_filter_exact(spark, world):
    root, collections, requests = world
    expected = {
        q: sum(exact_ok(r, d) for d in collections["movies"])
        for q, r in requests.items()
        if r["collection"] == "movies"
        and (r["genre"] is not None or r["min_rating"] is not None or r["max_rating"] is not None)
    }
    got = {r["query_id"]: r["hits"] for r in jobs.filter_exact(spark, root).collect()}
    assert got == expected


def test_filter_nested(spark, world):
    root, collections, requests = world
    expected = {
        q: sum(nested_ok(r, d, set(terms_of(r["text"]))) for d in collections["movies"])
        for q, r in requests.items()
        if r["collection"] == "movies" and r["person_id"] is not None and r["person_role"] is not None
    }
    got = {r["query_id"]: r["hits"] for r in jobs.filter_nested(spark, root).collect()}
    assert got == expected


def test_answer_search_queries(spark, world):
    root, collections, requests = world
    dterms = doc_terms(collections)
    expected = {}
    for q, r in requests.items():
        if r["collection"] != "movies":
            continue
        terms = set(terms_of(r["text"]))
        hits = []
        for d in collections["movies"]:
            if r["text"] is not None and not (terms & dterms.get(("movies", d["id"]), set())):
                continue
            if not exact_ok(r, d):
                continue
            if r["person_id"] is not None and r["person_role"] is not None and not nested_ok(r, d, terms):
                continue
            hits.append(d)
        page = None
        if r["sort"] in ("title", "-title"):
            by_id = sorted(hits, key=lambda d: d["id"])
            ordered = sorted(by_id, key=lambda d: d["title"].encode(), reverse=r["sort"] == "-title")
            size = 10 if r["size"] is None else max(r["size"], 0)
            page = [d["id"] for d in ordered[:size]]
        expected[q] = (len(hits), page)
    got = {r["query_id"]: (r["hits"], r["page"]) for r in jobs.answer_search_queries(spark, root).collect()}
    assert got == expected


def test_rank_search_results(spark, world):
    root, collections, requests = world
    counts = {name: {d["id"]: Counter() for d in docs} for name, docs in collections.items()}
    for (name, doc_id, _, term), tf in postings_of(collections).items():
        counts[name][doc_id][term] += tf
    df = {name: Counter(t for c in held.values() for t in c) for name, held in counts.items()}
    mean = {name: sum(c.total() for c in held.values()) / len(held) for name, held in counts.items()}
    expected = {}
    for q, r in requests.items():
        name, terms = r["collection"], set(terms_of(r["text"]))
        if r["sort"] is not None or name not in collections:
            continue
        scores = []
        for d in collections[name]:
            held = counts[name][d["id"]]
            if not terms & held.keys():
                continue
            if name == "movies" and not exact_ok(r, d):
                continue
            if name == "movies" and r["person_id"] is not None and r["person_role"] is not None and not nested_ok(r, d, terms):
                continue
            score = 0.0
            for t in sorted(terms & held.keys()):
                rarity = math.log(1 + (len(counts[name]) - df[name][t] + 0.5) / (df[name][t] + 0.5))
                score += rarity * 2.2 * held[t] / (held[t] + 1.2 * (0.25 + 0.75 * held.total() / mean[name]))
            scores.append((-round(score, 6), d["id"]))
        size = 10 if r["size"] is None else max(r["size"], 0)
        for rank, (score, doc_id) in enumerate(sorted(scores)[:size], 1):
            expected[q, rank] = (doc_id, pytest.approx(-score, abs=2e-6))
    got = jobs.rank_search_results(spark, root).collect()
    assert len(got) == len(expected)
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in got} == expected


def test_sort_by_title(spark, world):
    root, collections, _ = world
    ordered = sorted(sorted(collections["movies"], key=lambda d: d["id"]), key=lambda d: d["title"].encode())
    got = [(r["rank"], r["id"]) for r in jobs.sort_by_title(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, d["id"]) for i, d in enumerate(ordered[:100])]
