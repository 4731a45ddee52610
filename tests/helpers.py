"""Small builders and comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb

from filmstack.specs import TABLES


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write small snapshot tables with the declared schemas to ``root``."""
    schemas = {t: ", ".join(f"{c} {ty}" for c, ty in TABLES[t].snapshot) for t in TABLES}
    schemas["sync_state"] = "key string, modified timestamp, saved_at timestamp"
    schemas["search_queries"] = (
        "query_id bigint, issued_at timestamp, collection string, text string, genre string, "
        "min_rating double, max_rating double, person_id string, person_role string, sort string, size int"
    )
    for name, data in tables.items():
        spark.createDataFrame(data, schemas[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


def ts(s: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(s)


def uid(n: int) -> str:
    """A canonical UUID made from a small number (made up for the tests)."""
    return f"{n:08x}-0000-4000-8000-{n:012x}"
