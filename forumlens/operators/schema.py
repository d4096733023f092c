"""The one schema that fits every document of a JSON collection.

Each task reads its documents once and passes on only counts: for each field,
how many documents have it and which kinds of values it holds.  Adding up the
counts gives the same schema however the documents are partitioned.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("boolean", "string", "object", "array", "bigint", "double")
# Different fields that a task counts before it passes them on.
HELD_FIELDS = 100_000
# Stands for an array's elements in a field's path; no key of an object is None.
ELEMENT = None


def _kind(value: object) -> str:
    return {bool: "boolean", int: "bigint", float: "double", str: "string", dict: "object", list: "array"}[type(value)]


def _whole_number(digits: str) -> int | float:
    """An int if it fits 64 bits, else a float."""
    value = int(digits) if len(digits) <= 20 else float(digits)
    return value if -(1 << 63) <= value < 1 << 63 else float(value)


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_document(body: str | None) -> dict | None:
    """A JSON object, or None for anything else."""
    try:
        found = json.loads(body or "", parse_int=_whole_number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def fields_of(document: dict) -> dict[tuple, set[str]]:
    """The kinds of non-null values of each field, by its path from the top."""
    found: dict[tuple, set[str]] = {}
    open_values: list[tuple[tuple, object]] = [((), document)]
    while open_values:
        path, value = open_values.pop()
        inner = value.items() if isinstance(value, dict) else ((ELEMENT, v) for v in value)
        for key, v in inner:
            kinds = found.setdefault((*path, key), set())
            if v is not None:
                kinds.add(_kind(v))
            if isinstance(v, (dict, list)):
                open_values.append(((*path, key), v))
    return found


def field_counts(docs: DataFrame, body: str = "body", dropped: tuple[str, ...] = ("_id",)) -> DataFrame:
    """(path, documents, filled, and one column for each kind of value) of each field.

    ``path`` holds the keys from the top, null for an array's elements; each
    count is a number of documents.  Texts that are no JSON object don't
    count, and neither do the top-level keys ``dropped``.
    """
    names = ["documents", "filled", *KINDS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Counter] = {}

        def rows() -> pa.RecordBatch:
            columns = [pa.array(held, pa.list_(pa.string()))]
            columns += [pa.array([c[name] for c in held.values()], pa.int64()) for name in names]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["path", *names])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                document = parse_document(text) or {}
                for path, kinds in fields_of({k: v for k, v in document.items() if k not in dropped}).items():
                    held.setdefault(path, Counter()).update(["documents", *["filled"] * bool(kinds), *kinds])
            if len(held) > HELD_FIELDS:
                yield rows()
        yield rows()

    schema = "path array<string>, " + ", ".join(f"`{n}` long" for n in names)
    return docs.select(body).mapInArrow(count, schema).groupBy("path").agg(*(F.sum(n).alias(n) for n in names))


def typed_fields(counts: DataFrame) -> DataFrame:
    """(path, field, type, documents, filled) of the fields that the schema has.

    A field's type is the kind that all its values are of, ``double`` for mixed
    numbers, else ``string``; what lies inside a ``string`` has no field.
    """
    kinds = F.array_compact(F.array(*(F.when(F.col(k) > 0, F.lit(k)) for k in KINDS)))
    kind = F.when(F.size(kinds) == 1, kinds[0]).when(kinds == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string")
    name = F.transform("path", lambda key, i: F.when(key.isNull(), "[]").when(i == 0, key).otherwise(F.concat(F.lit("."), key)))
    fields = counts.select("path", F.array_join(name, "").alias("field"), kind.alias("type"), "documents", "filled")
    closed = fields.where("type = 'string'").select(F.col("path").alias("above"))
    inside = fields.where(F.size("path") > 1).select(
        "path", F.explode(F.transform(F.sequence(F.lit(1), F.size("path") - 1), lambda n: F.slice("path", 1, n))).alias("above"))
    return fields.join(inside.join(closed, "above", "left_semi").select("path"), "path", "left_anti")


def table_schema(fields: list[tuple[list, str]]) -> T.StructType:
    """The schema of (path, type) rows.

    An object without fields and an array without elements can't be stored as
    such; they are strings that hold JSON.
    """
    inner: dict[tuple, dict] = {}
    for path, kind in fields:
        inner.setdefault(tuple(path[:-1]), {})[path[-1]] = kind

    def build(path: tuple, kind: str) -> T.DataType:
        below = inner.get(path, {})
        if kind == "object" and below:
            return T.StructType([T.StructField(key, build((*path, key), k)) for key, k in sorted(below.items())])
        if kind == "array" and below:
            return T.ArrayType(build((*path, ELEMENT), below[ELEMENT]))
        return {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}.get(kind, T.StringType())

    return build((), "object") if fields else T.StructType()


def distinct_names(kind: T.DataType) -> T.DataType:
    """``kind`` with a number behind names that differ from an earlier one in case only."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    out, taken = [], {f.name.lower(): f.name for f in reversed(kind.fields)}
    for f in kind.fields:
        name, n = f.name, 1
        while taken.get(name.lower(), f.name) != f.name:
            n += 1
            name = f"{f.name}_{n}"
        taken[name.lower()] = f.name
        out.append(T.StructField(name, distinct_names(f.dataType)))
    return T.StructType(out)
