"""Ingest validation and conforming.

Each rule is a column expression, so a whole table is checked in one pass
with no Python on the executors.  A row's reasons are the names of the
columns that fail, in ascending order; an empty list means the row is valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstack.functions.ids import canonical_uuid, is_uuid
from filmstack.specs import ROLES, TABLES

REASONS = "_reasons"
# A numeric text value as a rating: optional sign, digits with an optional
# fraction, optional exponent.  'nan', 'inf' and type suffixes are rejected.
_NUMERIC = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"


def _column(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _rating_fails(df: DataFrame) -> Column:
    if "rating" not in df.columns:
        return F.lit(False)
    dtype = dict(df.dtypes)["rating"]
    if dtype == "string":
        return F.col("rating").isNotNull() & ~F.col("rating").rlike(_NUMERIC)
    return F.coalesce(F.isnan(F.col("rating").cast("double")), F.lit(False))


def reason_checks(df: DataFrame, table: str, skip: frozenset = frozenset()) -> dict[str, Column]:
    """Column name -> failing condition, for every rule of ``table``."""
    spec = TABLES[table]
    checks: dict[str, Column] = {"id": ~F.coalesce(is_uuid(_column(df, "id")), F.lit(False))}
    for name in spec.required:
        checks[name] = _column(df, name).isNull()
    for name in spec.ref_names:
        checks[name] = ~F.coalesce(is_uuid(_column(df, name)), F.lit(False))
    if table == "film_work":
        checks["rating"] = _rating_fails(df)
    if table == "person_film_work":
        checks["role"] = ~F.coalesce(_column(df, "role").isin(*ROLES), F.lit(False))
    return {k: v for k, v in checks.items() if k not in skip}


def with_reasons(df: DataFrame, table: str, skip: frozenset = frozenset()) -> DataFrame:
    checks = reason_checks(df, table, skip)
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())])
    return df.withColumn(REASONS, F.array_compact(reasons))


def split_valid(df: DataFrame, table: str, skip: frozenset = frozenset()):
    """(valid rows, rejected rows with ``_reasons``)."""
    checked = with_reasons(df, table, skip)
    valid = checked.where(F.size(REASONS) == 0).drop(REASONS)
    rejected = checked.where(F.size(REASONS) > 0)
    return valid, rejected


def valid_rows(df: DataFrame, table: str, skip: frozenset = frozenset()) -> DataFrame:
    """Rows passing every rule (without materialising the reasons)."""
    checks = reason_checks(df, table, skip)
    failing = reduce(lambda a, b: a | b, checks.values())
    return df.where(~failing)


def canonicalize(df: DataFrame, table: str) -> DataFrame:
    """Replace ``id`` and every reference column by its canonical UUID."""
    cols = ["id"] + TABLES[table].ref_names
    return df.withColumns({c: canonical_uuid(F.col(c)) for c in cols if c in df.columns})


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared ingest columns in order and type.  A column the source lacks
    takes its declared default (NULL when none); explicit NULLs stay."""
    spec = TABLES[table]
    defaults = dict(spec.defaults)
    cols = []
    for name, dtype in spec.ingest:
        if name in df.columns:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(dtype).alias(name))
    return df.select(*cols, *[c for c in keep if c in df.columns])


def validate_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every rejected row of the given snapshot tables: tbl, id as given,
    reasons.  Repeated failing rows repeat."""
    parts = []
    for table, df in raw_tables.items():
        checked = with_reasons(df, table)
        parts.append(
            checked.where(F.size(REASONS) > 0).select(
                F.lit(table).alias("tbl"),
                _column(df, "id").alias("id"),
                F.col(REASONS).alias("reasons"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quality_report(rejected: DataFrame) -> DataFrame:
    """Rejected rows per table and reason (a row counts under each reason)."""
    return (
        rejected.select("tbl", F.explode("reasons").alias("reason"))
        .groupBy("tbl", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def conformed_valid(df: DataFrame, table: str) -> DataFrame:
    """Valid rows in declared ingest form with canonical ids; repeats stay."""
    return conform(canonicalize(valid_rows(df, table), table), table)
