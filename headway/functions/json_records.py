"""Typed fields of JSON records.

Parsed tables hold one JSON object per row. :func:`json_fields` reads the wanted fields of many
records at once with Arrow's JSON reader, which is several times faster than ``from_json``. Arrow
reads strictly: it takes a record only if every wanted field is written in its declared type.
All other records go through ``from_json`` and casts, so a field that is written in another way
or can't be read gives the same value as there.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
# Records that are not split further once one of them can't be read.
_FEW = 64


def _nested(fields: dict[str, tuple[str, str]]) -> pa.Schema:
    """The Arrow schema of records that holds just the fields' paths."""
    tree: dict = {}
    for path, kind in fields.values():
        *outer, last = path.split(".")
        reduce(lambda node, name: node.setdefault(name, {}), outer, tree)[last] = _TYPES[kind]

    def struct(node: dict) -> pa.StructType:
        return pa.struct([(name, struct(below) if isinstance(below, dict) else below) for name, below in node.items()])

    return pa.schema(struct(tree))


def _read(records: pa.Array, options: pj.ParseOptions) -> list[pa.Table | int]:
    """The records as tables, in order; in place of records that can't be read, their number."""
    if not len(records):
        return []
    try:
        lines = pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), records)
        data = pc.binary_join(lines, "\n")[0].as_buffer()
        if data.to_pybytes().count(b"\n") == len(records) - 1:
            table = pj.read_json(pa.BufferReader(data), pj.ReadOptions(use_threads=False, block_size=data.size + 1), options)
            if len(table) == len(records):
                return [table]
    except pa.ArrowInvalid:
        pass
    if len(records) <= _FEW:
        return [len(records)]
    half = len(records) // 2
    return _read(records[:half], options) + _read(records[half:], options)


def read_fields(records: pa.Array, fields: dict[str, tuple[str, str]]) -> pa.StructArray:
    """The ``fields`` of each record that Arrow can read; of the others, the record itself as ``_rest``."""
    # Each of these holds one object at least, so that as many objects as records means one in each.
    whole = pc.and_(pc.starts_with(records, "{"), pc.ends_with(records, "}")).fill_null(False)
    options = pj.ParseOptions(explicit_schema=_nested(fields), newlines_in_values=False, unexpected_field_behavior="ignore")
    columns: list[list[pa.Array]] = [[] for _ in fields]
    read = []
    for part in _read(records.filter(whole), options):
        n = part if isinstance(part, int) else len(part)
        read.append(pa.repeat(not isinstance(part, int), n))
        for found, (path, kind) in zip(columns, fields.values(), strict=True):
            if isinstance(part, int):
                found.append(pa.nulls(n, _TYPES[kind]))
            else:
                outer, *inner = path.split(".")
                column = part[outer].combine_chunks()
                found.append(pc.struct_field(column, inner) if inner else column)
    done = pa.concat_arrays([pa.array([], pa.bool_()), *read])
    values = [pa.concat_arrays([pa.array([], _TYPES[kind]), *found]) for found, (_, kind) in zip(columns, fields.values(), strict=True)]
    rest = pa.nulls(len(records), records.type)
    if done.true_count < len(records):  # back to the records' places: those that were left out take a null
        place = pc.if_else(whole, pc.subtract(pc.cumulative_sum(whole.cast(pa.int64())), 1), None)
        values = [value.take(place) for value in values]
        rest = records.take(pc.if_else(done.take(place).fill_null(False), None, pa.array(range(len(records)), pa.int64())))
    return pa.StructArray.from_arrays([*values, rest], names=[*fields, "_rest"])


def json_fields(record: Column, schema: str, fields: dict[str, tuple[str, str]]) -> Column:
    """The ``fields`` of a JSON text as a struct: each name with its path in the record and its type.

    Types are ``string``, ``bigint`` and ``double``. ``schema`` is that of the whole record for ``from_json``, all in text.
    """
    kinds = ", ".join(f"{name} {kind}" for name, (_, kind) in fields.items())
    found = F.arrow_udf(lambda records: read_fields(records, fields), f"{kinds}, _rest string")(record)

    def cast(parsed: Column) -> Column:
        texts = {name: reduce(lambda value, step: value[step], path.split("."), parsed) for name, (path, _) in fields.items()}
        return F.struct(*[(text if fields[name][1] == "string" else text.try_cast(fields[name][1])).alias(name) for name, text in texts.items()])

    rest = F.transform(F.array(F.from_json(found["_rest"], schema)), cast)[0]
    return F.when(found["_rest"].isNull(), F.struct(*[found[name].alias(name) for name in fields])).otherwise(rest)
