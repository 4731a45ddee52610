"""Sync rounds on stored link files."""

import pytest

from filmstack import jobs
from tests.helpers import rows
from tests.test_golden import D2, D3

LOG = "id string, tbl string, old_film_work_id string, film_work_id string, changed_at timestamp"


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id string")


def pairs(df):
    return sorted((r.film_work_id, r.person_id, r.role) for r in df.collect())


def test_job_equals_the_round_on_whole_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        assert rows(jobs.sync_movies_by_link_files(spark, root)) == rows(jobs.sync_movies(spark, root))
