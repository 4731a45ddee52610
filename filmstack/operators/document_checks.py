"""Document validation against a collection's declared fields.

A document is rejected when a required field is missing (absent or NULL) or
when it carries a field the collection does not declare, at top level or in
the objects of ``actors`` and ``writers``.  Reasons are field paths such as
``title`` or ``actors.role``, sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.functions.ids import canonical_uuid
from filmstack.specs import DocumentSpec

def _empty() -> Column:
    return F.array().cast("array<string>")


def _field_is_null(name: str):
    return lambda o: o[name].isNull()


def _prefixed(prefix: str):
    return lambda k: F.concat(F.lit(f"{prefix}."), k)


def _sorted_reasons(parts: list[Column]) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*parts)))))


def frame_reasons(docs: DataFrame, spec: DocumentSpec) -> Column:
    """Reasons for documents held as a DataFrame (nested columns)."""
    declared = set(spec.names)
    parts = [F.array(*[F.lit(c) for c in docs.columns if c not in declared]) if set(docs.columns) - declared else _empty()]
    for name in spec.required:
        parts.append(F.array(F.when(F.col(name).isNull(), F.lit(name)) if name in docs.columns else F.lit(name)))
    schema = {f.name: f.dataType for f in docs.schema.fields}
    for lst in spec.object_lists:
        dtype = schema.get(lst)
        if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
            continue
        fields = dtype.elementType.names
        extra = [f"{lst}.{f}" for f in fields if f not in spec.object_fields]
        parts.append(F.when(F.size(lst) > 0, F.array(*[F.lit(e) for e in extra])).otherwise(_empty()) if extra else _empty())
        for req in spec.object_required:
            if req in fields:
                missing = F.exists(lst, _field_is_null(req))
            else:
                missing = F.size(lst) > 0
            parts.append(F.array(F.when(F.coalesce(missing, F.lit(False)), F.lit(f"{lst}.{req}"))))
    return _sorted_reasons(parts)


def split_documents(docs: DataFrame, spec: DocumentSpec):
    """(valid documents, rejected documents with a ``reasons`` column)."""
    checked = docs.withColumn("reasons", frame_reasons(docs, spec))
    valid = checked.where(F.size("reasons") == 0).select(*spec.names)
    rejected = checked.where(F.size("reasons") > 0)
    return valid, rejected


def json_reasons(line: Column, spec: DocumentSpec) -> Column:
    """Reasons for documents held as JSON object text."""
    declared = F.array(*[F.lit(n) for n in spec.names])
    parts = [F.array_except(F.coalesce(F.json_object_keys(line), _empty()), declared)]
    for name in spec.required:
        parts.append(F.array(F.when(F.get_json_object(line, f"$.{name}").isNull(), F.lit(name))))
    if spec.object_lists:
        obj_schema = ", ".join(f"{lst}: array<map<string,string>>" for lst in spec.object_lists)
        parsed = F.from_json(line, f"struct<{obj_schema}>")
        allowed = F.array(*[F.lit(f) for f in spec.object_fields])
        for lst in spec.object_lists:
            objs = F.coalesce(parsed[lst], F.array().cast("array<map<string,string>>"))
            keys = F.array_distinct(F.flatten(F.transform(objs, lambda o: F.map_keys(o))))
            parts.append(F.transform(F.array_except(keys, allowed), _prefixed(lst)))
            for req in spec.object_required:
                parts.append(F.array(F.when(F.exists(objs, _field_is_null(req)), F.lit(f"{lst}.{req}"))))
    return _sorted_reasons(parts)


def rejected_json_documents(lines: DataFrame, spec: DocumentSpec, line_col: str = "line") -> DataFrame:
    """id (canonical), reasons of each rejected JSON document, once."""
    checked = lines.select(
        canonical_uuid(F.get_json_object(F.col(line_col), "$.id")).alias("id"),
        json_reasons(F.col(line_col), spec).alias("reasons"),
    )
    return checked.where(F.size("reasons") > 0).distinct()
