"""Reshaping nested documents: renaming or removing fields by path,
pruning empty values and unwrapping wrapper elements, plucking leaves, and
appending tables with different columns.

All of these rebuild columns from the schema with ``struct``, ``transform``
and ``when``: they are projections, run inside generated code, and never
move rows between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rebuild(col: Column, dtype: T.DataType, path: str, renames: Mapping[str, str | None]) -> Column:
    if isinstance(dtype, T.StructType):
        members = []
        for f in dtype.fields:
            p = f"{path}.{f.name}" if path else f.name
            if p in renames and renames[p] is None:
                continue
            sub = _rebuild(col.getField(f.name), f.dataType, p, renames)
            members.append(sub.alias(renames.get(p) or f.name))
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _rebuild(x, dtype.elementType, path, renames))
    return col


def rename_nested(df: DataFrame, renames: Mapping[str, str | None]) -> DataFrame:
    """Rename (``path -> new name``) or remove (``path -> None``) fields at any
    depth. Paths are dotted and pass through arrays without an index
    (``enrichment.k_number``, ``products.name``)."""
    out = []
    for f in df.schema.fields:
        if f.name in renames and renames[f.name] is None:
            continue
        c = _rebuild(F.col(f"`{f.name}`"), f.dataType, f.name, renames)
        out.append(c.alias(renames.get(f.name) or f.name))
    return df.select(*out)


def _prune(col: Column, dtype: T.DataType, wrappers: Mapping[str, str], path: str) -> Column:
    if isinstance(dtype, T.StructType):
        if path in wrappers:
            inner = wrappers[path]
            field = dtype[inner]
            return _prune(col.getField(inner), field.dataType, wrappers, f"{path}.{inner}")
        members, alive = [], F.lit(False)
        for f in dtype.fields:
            p = f"{path}.{f.name}" if path else f.name
            sub = _prune(col.getField(f.name), f.dataType, wrappers, p)
            members.append(sub.alias(f.name))
            alive = alive | sub.isNotNull()
        return F.when(alive, F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        kept = F.filter(F.transform(col, lambda x: _prune(x, dtype.elementType, wrappers, path)),
                        lambda x: x.isNotNull())
        return F.when(F.size(kept) > 0, kept)
    if isinstance(dtype, T.StringType):
        return F.when(F.trim(col) != "", col)
    return col


def prune_and_unwrap(df: DataFrame, wrappers: Mapping[str, str] | None = None) -> DataFrame:
    """Remove empty values at any depth: blank strings, structs whose fields
    are all empty, and arrays with no non-empty element become NULL.

    ``wrappers`` maps the path of a wrapper struct to its only meaningful
    child, which replaces it (``identifiers -> identifier`` turns
    ``{identifiers: {identifier: [...]}}`` into ``{identifiers: [...]}``).
    """
    wrappers = dict(wrappers or {})
    out = []
    for f in df.schema.fields:
        out.append(_prune(F.col(f"`{f.name}`"), f.dataType, wrappers, f.name).alias(f.name))
    return df.select(*out)


def pluck(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select dotted paths under their leaf names; a missing path gives a
    NULL string column instead of an error."""
    from vigil.functions.search import field_values

    out = []
    for p in paths:
        leaf = p.rsplit(".", 1)[-1]
        try:
            parts = p.split(".")
            dtype = df.schema[parts[0]].dataType
            crosses = False
            for part in parts[1:]:
                while isinstance(dtype, T.ArrayType):
                    dtype, crosses = dtype.elementType, True
                dtype = dtype[part].dataType
            col = field_values(df, p) if crosses else F.col(p)
            out.append(col.alias(leaf))
        except (KeyError, ValueError, TypeError):
            out.append(F.lit(None).cast("string").alias(leaf))
    return df.select(*out)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "origin") -> DataFrame:
    """Append tables whose columns differ (missing ones become NULL) and
    mark each row with the name of the table it came from."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to append")
    return out
