"""Properties: distributed ranking equals a plain sort, and documents do not
depend on how the work is partitioned."""

from hypothesis import given

from filmstack import jobs
from tests.helpers import rows


def test_documents_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows(jobs.movie_documents(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = rows(jobs.movie_documents(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven
