"""Column conforming: renames, trimming, empty values, code decoding,
multi-value splitting, ingredient zipping and the public projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import strip_edges


def conform_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    trim: bool = True, empty_as_null: bool = True,
                    null_tokens: Sequence[str] = (), ignore_case: bool = False) -> DataFrame:
    """One ``select`` that renames, keeps or drops, trims and nulls empty values."""
    rename = dict(rename or {})
    if ignore_case:
        lower = {k.lower(): v for k, v in rename.items()}
        rename = {c: lower[c.lower()] for c in df.columns if c.lower() in lower}
    out = []
    for f in df.schema.fields:
        name = rename.get(f.name, f.name)
        if f.name in drop or (keep is not None and name not in keep):
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            if trim:
                c = strip_edges(c)
            if empty_as_null:
                c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
            if null_tokens:
                c = F.when(c.isin(*null_tokens), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)


def code_table(lookup: DataFrame, key_name: str) -> DataFrame:
    """``(code, description)`` for one code table, codes trimmed; when a code
    repeats, the smallest description wins."""
    return (lookup.where(F.trim(F.col("key_name")) == key_name)
            .select(F.trim("code").alias("_code"), F.col("code_desc"))
            .groupBy("_code").agg(F.min("code_desc").alias("_desc")))


def decode_codes(df: DataFrame, col: str, lookup: DataFrame, key_name: str, out: str,
                 keep_code: bool = True, default: str | None = None) -> DataFrame:
    """Code -> description by a left join to the code table.

    Unknown codes keep their value (``keep_code``) or take ``default``.
    """
    table = code_table(lookup, key_name)
    joined = df.join(table, F.trim(F.col(col)) == F.col("_code"), "left")
    fallback = F.col(col) if keep_code else F.lit(default)
    return joined.withColumn(out, F.coalesce(F.col("_desc"), fallback)).drop("_code", "_desc")


def split_multivalue(col: Column, sep: str = ";", distinct: bool = False) -> Column:
    """Split on a separator, trim parts and drop empty ones; order kept."""
    parts = F.filter(F.transform(F.split(F.coalesce(col, F.lit("")), sep), strip_edges),
                     lambda p: p != "")
    return F.array_distinct(parts) if distinct else parts


def zip_ingredients(names: Column, strengths: Column, units: Column, sep: str = ";") -> Column:
    """Parallel lists -> ``[{name, strength}]``; names set the length, and the
    unit is appended to the strength when present."""
    n = F.transform(F.split(F.coalesce(names, F.lit("")), sep), lambda x: F.trim(x))
    s = F.transform(F.split(F.coalesce(strengths, F.lit("")), sep), lambda x: F.trim(x))
    u = F.transform(F.split(F.coalesce(units, F.lit("")), sep), lambda x: F.trim(x))

    def item(name: Column, i: Column) -> Column:
        st = F.get(s, i)
        un = F.get(u, i)
        st = F.when(st == "", F.lit(None).cast("string")).otherwise(st)
        un = F.when(un == "", F.lit(None).cast("string")).otherwise(un)
        strength = F.when(un.isNotNull() & st.isNotNull(), F.concat_ws(" ", st, un)).otherwise(st)
        name = F.when(name == "", F.lit(None).cast("string")).otherwise(name)
        return F.struct(name.alias("name"), strength.alias("strength"))

    items = F.transform(n, item)
    return F.when(names.isNull() | (F.trim(names) == ""), F.array().cast(
        "array<struct<name:string,strength:string>>")).otherwise(items)


HIDDEN_PREFIXES = ("@", "baseline_")
HIDDEN_SUFFIXES = ("_exact",)


def _hidden(name: str) -> bool:
    return name.startswith(HIDDEN_PREFIXES) or name.endswith(HIDDEN_SUFFIXES)


def _project(col: Column, dtype: T.DataType) -> tuple[Column, bool]:
    if isinstance(dtype, T.StructType):
        changed = False
        members = []
        for f in dtype.fields:
            if _hidden(f.name):
                changed = True
                continue
            sub, ch = _project(col.getField(f.name), f.dataType)
            changed = changed or ch
            members.append(sub.alias(f.name))
        if not changed:
            return col, False
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*members)), True
    if isinstance(dtype, T.ArrayType):
        probe, ch = _project(F.col("x"), dtype.elementType)
        if not ch:
            return col, False
        return F.transform(col, lambda x: _project(x, dtype.elementType)[0]), True
    return col, False


def public_projection(df: DataFrame) -> DataFrame:
    """Remove internal (``@*``), ``*_exact`` and ``baseline_*`` fields at any depth."""
    out = []
    for f in df.schema.fields:
        if _hidden(f.name):
            continue
        c, _ = _project(F.col(f"`{f.name}`"), f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def merge_overflow(*cols: Column) -> Column:
    """Join overflow text columns with single spaces, skipping NULLs; NULL if all are NULL."""
    joined = F.concat_ws(" ", *cols)
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, joined)
