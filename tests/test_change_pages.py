"""Stored pages of changes."""

from filmstack.operators import changes
from filmstack.sources.pages import ChangePages
from tests.helpers import ts


def test_pages_equal_a_sorted_list(spark, scratch):
    """Changes with ties and without a time; the last page is not full."""
    rows = [(f"{n:03}", None if n % 10 == 0 else ts(f"2024-01-{n % 7 + 1:02} 00:00:00")) for n in range(103)]
    changed = spark.createDataFrame(rows, "id string, modified timestamp").repartition(5)
    pages = ChangePages(spark, f"{scratch}/pages").write(changed)
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or ts("2024-01-01"), r[0]))
    assert pages.count(25) == 5
    for number in (0, 3, 4, 5):
        want = order[number * 25 : (number + 1) * 25]
        latest = max((m for _, m in want if m), default=None)
        got = sorted(map(tuple, pages.page(number, 25).collect()))
        assert got == [(number * 25 + i, *r, latest) for i, r in enumerate(want, 1)]
        if number < 4:
            assert got == sorted(map(tuple, changes.change_page(changed, number * 25, 25).collect()))


def test_a_page_is_a_range_of_ranks_in_the_scan(spark, scratch):
    changed = spark.range(1000).selectExpr("string(id) AS id", "timestamp'2024-01-01' AS modified")
    page = ChangePages(spark, f"{scratch}/pages").write(changed).page(7, 100)
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(rank,700)" in plan and "LessThanOrEqual(rank,800)" in plan


def test_no_changes(spark, scratch):
    pages = ChangePages(spark, f"{scratch}/pages").write(spark.createDataFrame([], "id string, modified timestamp"))
    assert pages.count() == 0 and pages.page(0).count() == 0
