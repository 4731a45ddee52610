"""Physical plans: no cartesian products, cursor filters reach the scan,
and Python runs only for the stemmers."""

import contextlib
import io
import re

from filmstack import jobs
from filmstack.operators import analysis
from tests.helpers import ts, uid, write_tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_movie_documents_plan(spark, data_dir):
    text = plan(jobs.movie_documents(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # Aggregate first: two per-film aggregates are joined to the films.
    assert text.count("ObjectHashAggregate") >= 2


def test_credits_are_collected_once(spark, data_dir):
    """One set per film instead of one for each list, which repeat the names."""
    text = plan(jobs.movie_documents(spark, f"{data_dir}/sf0.001"))
    assert "collect_set(struct(role" in text
    assert "collect_set(CASE WHEN" not in text


def test_terms_are_counted_where_documents_lie(spark, data_dir):
    """Documents are shuffled whole, so no exchange deals single terms."""
    text = plan(jobs.analyze_fields(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(collection#\w+, id#\w+, \d+\)", text)
    assert not re.search(r"hashpartitioning\([^)]*term", text)


def test_tasks_that_count_terms_grow_with_documents(spark, data_dir, monkeypatch):
    monkeypatch.setattr(analysis, "COUNTED_TOGETHER", 10)
    text = plan(jobs.analyze_fields(spark, f"{data_dir}/sf0.001"))
    tasks = re.search(r"hashpartitioning\(collection#\w+, id#\w+, (\d+)\)", text)
    assert int(tasks[1]) > 4


def test_cursor_filter_is_pushed_to_the_scan(spark, tmp_path):
    # Made-up rows: one film and a cursor before its change.
    root = write_tables(spark, str(tmp_path), {
        "film_work": [(uid(1), "A", None, None, 1.0, "movie", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))],
        "genre": [], "person": [], "genre_film_work": [], "person_film_work": [],
        "sync_state": [("film_work_modified", ts("2024-01-15 00:00:00"), ts("2024-01-16 00:00:00"))],
    })
    text = plan(jobs.changed_since(spark, root))
    assert "GreaterThan(modified," in text


def test_python_only_in_stemming(spark, data_dir):
    # The stems are computed once over the written vocabulary; the postings
    # plan itself joins the stored vocabulary and runs no Python.
    text = plan(jobs.analyze_fields(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "vocabulary-" in text
    assert "CartesianProduct" not in text


def test_search_plan_has_no_pair_joins(spark, data_dir):
    text = plan(jobs.answer_search_queries(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
