"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from filmstack.session import configure, ship_package
from filmstack.sources.snapshot import table_path


#: Up to this many rows are computed at once.
ROWS = 1_000
#: Up to this many rows of at most three numbers go to every executor.
MOST_SENT = 500_000


@lru_cache(maxsize=1)
def worker_table(make: Callable, *args):
    """``make(*args)``, kept in a Python worker between its tasks.  Only the
    last table is kept, since workers outlive the jobs that need one."""
    return make(*args)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    # Rows hold whole texts, so fewer of them travel to Python at once.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    return spark.read.parquet(table_path(root, name))


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (names
    are compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def sendable(df: DataFrame, most: int = MOST_SENT, lists: str | None = None) -> DataFrame:
    """``df``, marked for sending to every executor if it is small enough.  The
    table passes through the driver's memory, so entries of a column ``lists``
    count like rows."""
    size = F.count(F.lit(1)) if lists is None else F.sum(F.greatest(F.size(lists), F.lit(1)))
    return F.broadcast(df) if (df.agg(size).first()[0] or 0) <= most else df


def append_struct(
    df: DataFrame, name: str, schema: str, column: str, compute: Callable[[list], list[dict]]
) -> DataFrame:
    """``df`` with a new struct column ``name``: ``compute`` gets the values of
    ``column`` of one Arrow batch as a list and returns one dict per value.
    All other columns pass through unchanged."""
    ship_package(df.sparkSession)
    kind = T._parse_datatype_string(schema)
    out = T.StructType([*df.schema.fields, T.StructField(name, kind, True)])
    field = pa.field(name, to_arrow_type(kind))
    return df.mapInArrow(partial(_append, column=column, compute=compute, field=field), out)


def _append(
    batches: Iterator[pa.RecordBatch], column: str, compute: Callable, field: pa.Field
) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
        values = batch.column(batch.schema.get_field_index(column)).to_pylist()
        made = pa.array(compute(values), type=field.type)
        yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, field.name])
    # The worker lives on; what Arrow keeps for reuse would count against the next job.
    pa.default_memory_pool().release_unused()
