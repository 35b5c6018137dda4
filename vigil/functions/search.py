"""Search predicates over nested documents.

Each function returns a boolean ``Column`` for ``df.where``. A dotted path
crosses structs and arrays; it matches when any element value matches. The
predicates never return NULL: a missing or null field makes a leaf false, so
``NOT`` of that leaf is true, as a search engine treats absent fields.

Predicates are plain Spark expressions (higher-order array functions, no
Python), so filters on flat columns still push down to the Parquet scan and
the rest runs inside the executors' generated code.
"""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import literal_tokens, tokens


def _leaf(dtype: T.DataType, parts: list[str]) -> T.DataType:
    for part in parts:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            raise ValueError(f"unknown field {part!r}")
        dtype = dtype[part].dataType
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype


def _resolve(col: Column, dtype: T.DataType, parts: list[str]) -> tuple[Column, T.DataType, bool]:
    """Walk a dotted path; returns (column, leaf type, crossed_an_array)."""
    if not parts:
        if isinstance(dtype, T.ArrayType):
            return col, dtype.elementType, True
        return col, dtype, False
    head, rest = parts[0], parts[1:]
    if isinstance(dtype, T.StructType):
        names = {f.name: f.dataType for f in dtype.fields}
        if head not in names:
            raise ValueError(f"unknown field {head!r}")
        return _resolve(col.getField(head), names[head], rest)
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        leaf = _leaf(elem, parts)

        def inner(x: Column) -> Column:
            c, _, arr = _resolve(x, elem, parts)
            return c if arr else F.array(c)

        # Compact away NULL inner arrays first: flatten() of an array that
        # holds a NULL array is NULL.
        return F.flatten(F.array_compact(F.transform(col, inner))), leaf, True
    raise ValueError(f"cannot descend into {head!r} of a {dtype.simpleString()}")


def field_values(df: DataFrame, path: str) -> Column:
    """All values at a dotted path as one array (NULL when the path is absent)."""
    parts = path.split(".")
    top = {f.name: f.dataType for f in df.schema.fields}
    if parts[0] not in top:
        raise ValueError(f"unknown field {parts[0]!r}")
    col, _, crossed = _resolve(F.col(f"`{parts[0]}`"), top[parts[0]], parts[1:])
    return col if crossed else F.array(col)


def leaf_type(df: DataFrame, path: str) -> T.DataType:
    parts = path.split(".")
    top = {f.name: f.dataType for f in df.schema.fields}
    return _resolve(F.col(f"`{parts[0]}`"), top[parts[0]], parts[1:])[1]


def _any(values: Column, pred: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.exists(values, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def match_all() -> Column:
    """No search: every document."""
    return F.lit(True)


def match_terms(df: DataFrame, path: str, text: str, op: str = "or") -> Column:
    """Token match: any (``op='or'``) or every (``op='and'``) token of ``text``
    equals a token of some value at ``path``. Case does not matter."""
    wanted = sorted(set(literal_tokens(text)))
    if not wanted:
        return F.lit(False)
    values = field_values(df, path)
    if op == "or":
        want = F.array(*[F.lit(t) for t in wanted])
        return _any(values, lambda v: _contains_any(v, wanted) & F.arrays_overlap(tokens(v), want))
    if op == "and":
        cond = F.lit(True)
        for t in wanted:
            cond = cond & _any(values, lambda v, t=t: _contains_all(v, [t])
                               & F.array_contains(tokens(v), F.lit(t)))
        return cond
    raise ValueError("op must be 'or' or 'and'")


def _contains_any(value: Column, parts: list[str]) -> Column:
    """Cheap test that must hold before tokenizing: a token equal to a
    lower-case part is a substring of the lower-cased value."""
    low = F.lower(value)
    cond = F.lit(False)
    for p in parts:
        cond = cond | low.contains(p)
    return cond


def _contains_all(value: Column, parts: list[str]) -> Column:
    low = F.lower(value)
    cond = F.lit(True)
    for p in parts:
        if p:
            cond = cond & low.contains(p)
    return cond


def match_phrase(df: DataFrame, path: str, phrase: str) -> Column:
    """The phrase's tokens appear adjacent and in order inside one value."""
    wanted = literal_tokens(phrase)
    if not wanted:
        return F.lit(False)
    needle = " " + " ".join(wanted) + " "
    values = field_values(df, path)
    # Values that lack any phrase token as a substring are skipped before
    # they are tokenized.
    return _any(values, lambda v: _contains_all(v, wanted)
                & F.concat(F.lit(" "), F.array_join(tokens(v), " "), F.lit(" ")).contains(needle))


def match_exact(df: DataFrame, path: str, value, upper: bool = False) -> Column:
    """Whole-value equality (case-sensitive). ``upper`` upper-cases stored
    values first, as for reaction terms; surrounding spaces still count."""
    values = field_values(df, path)
    lit = F.lit(value)
    if upper:
        return _any(values, lambda v: F.upper(v) == lit)
    return _any(values, lambda v: v == lit)


def wildcard_regex(pattern: str) -> str:
    """Anchored regular expression for a ``*`` wildcard pattern; every other
    character, ``%`` and ``_`` included, is literal."""
    return "^" + ".*".join(re.escape(p) for p in pattern.lower().split("*")) + "$"


def match_wildcard(df: DataFrame, path: str, pattern: str) -> Column:
    """A lower-cased ``*`` pattern matches one whole token of some value.
    A bare ``*`` means the field has a value."""
    if pattern.strip() == "*":
        return has_value(df, path)
    rx = wildcard_regex(pattern)
    literal_parts = [p for p in pattern.lower().split("*") if p]
    values = field_values(df, path)
    return _any(values, lambda v: _contains_all(v, literal_parts)
                & F.exists(tokens(v), lambda t: t.rlike(rx)))


def in_range(df: DataFrame, path: str, lo=None, hi=None, include_lo: bool = True,
             include_hi: bool = True, convert: Callable[[Column], Column] | None = None) -> Column:
    """Bounds on numbers, dates or strings; ``None`` is an open side. Both
    bounds are tested on the same value. ``convert`` maps a stored value to
    the compared type (for instance a date parser); NULL never matches."""
    values = field_values(df, path)

    def pred(v: Column) -> Column:
        x = convert(v) if convert else v
        ok = x.isNotNull()
        if lo is not None:
            ok = ok & ((x >= F.lit(lo)) if include_lo else (x > F.lit(lo)))
        if hi is not None:
            ok = ok & ((x <= F.lit(hi)) if include_hi else (x < F.lit(hi)))
        return ok

    return _any(values, pred)


def has_value(df: DataFrame, path: str) -> Column:
    """At least one non-null value at the path; an empty array is missing."""
    return _any(field_values(df, path), lambda v: v.isNotNull())


def is_missing(df: DataFrame, path: str) -> Column:
    return ~has_value(df, path)


def combine(must: Iterable[Column] = (), should: Iterable[Column] = (),
            must_not: Iterable[Column] = ()) -> Column:
    """Boolean query: every ``must``, at least one ``should`` unless a
    ``must`` is present, and no ``must_not``."""
    must, should, must_not = list(must), list(should), list(must_not)
    cond = F.lit(True)
    for c in must:
        cond = cond & c
    if should and not must:
        any_should = F.lit(False)
        for c in should:
            any_should = any_should | c
        cond = cond & any_should
    for c in must_not:
        cond = cond & ~c
    return cond


def string_leaves(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every string leaf, through structs and arrays."""
    out: list[str] = []

    def walk(dtype: T.DataType, path: str) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dtype, T.StringType):
            out.append(path)

    walk(schema, prefix)
    return out


def scalar_leaves(schema: T.StructType) -> list[str]:
    """Dotted paths of every non-struct, non-array leaf."""
    out: list[str] = []

    def walk(dtype: T.DataType, path: str) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif not isinstance(dtype, T.MapType):
            out.append(path)

    walk(schema, "")
    return out


def match_any_field(df: DataFrame, text: str, field_glob: str = "*") -> Column:
    """A term with no field searches every string leaf matching ``field_glob``."""
    paths = [p for p in string_leaves(df.schema) if fnmatch.fnmatchcase(p, field_glob)]
    cond = F.lit(False)
    for p in paths:
        cond = cond | match_terms(df, p, text)
    return cond
