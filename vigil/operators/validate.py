"""Enforcing a declared schema on raw text rows.

Raw extracts arrive as text. A declared schema gives each field its type
and says which fields are required. Every row is kept: values are cast with
``try_cast`` (so a bad value never stops the job), and a row whose required
field is missing, whose value does not fit its type, or that carries a field
the schema does not know (when strict) gets a ``reject_reason``. Accepted
and rejected rows together are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for "no value" in numeric fields of the sources.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _typed(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                          T.DoubleType, T.DecimalType)):
        return F.when(col.rlike(NUMBER_PATTERN), F.trim(col).try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        t = F.lower(F.trim(col))
        return F.when(t.isin("true", "y", "yes", "1"), F.lit(True)).when(
            t.isin("false", "n", "no", "0"), F.lit(False))
    return col.try_cast(dtype)


def enforce_schema(df: DataFrame, schema: T.StructType, strict: bool = False,
                   null_on_bad: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of ``schema`` plus ``reject_reason`` (NULL when accepted).

    Reasons, first that applies: ``unknown_field:<name>`` (strict only, a
    column outside the schema holds a value), ``missing:<name>`` (a
    non-nullable field is NULL or blank), ``bad_value:<name>`` (a value that
    does not fit its type). Fields in ``null_on_bad`` turn a bad value into
    NULL instead of rejecting the row (ages written as ``unk``, say).
    """
    declared = {f.name for f in schema.fields}
    reason = None
    if strict:
        for c in df.columns:
            if c not in declared:
                cond = F.col(f"`{c}`").isNotNull()
                reason = F.when(cond, F.lit(f"unknown_field:{c}")) if reason is None else reason.when(
                    cond, F.lit(f"unknown_field:{c}"))
    out = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast("string")
        typed = _typed(raw.cast("string") if f.name in df.columns else raw, f.dataType)
        blank = raw.isNull() | (F.trim(raw.cast("string")) == "")
        if not f.nullable:
            reason = (F.when(blank, F.lit(f"missing:{f.name}")) if reason is None
                      else reason.when(blank, F.lit(f"missing:{f.name}")))
        if f.name not in null_on_bad:
            bad = ~blank & typed.isNull()
            reason = (F.when(bad, F.lit(f"bad_value:{f.name}")) if reason is None
                      else reason.when(bad, F.lit(f"bad_value:{f.name}")))
        out.append(F.when(blank, F.lit(None).cast(f.dataType)).otherwise(typed).alias(f.name))
    reason = F.lit(None).cast("string") if reason is None else reason
    return df.select(*out, reason.alias("reject_reason"))


def split_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the reason column, rejected rows with it)."""
    return (checked.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            checked.where(F.col("reject_reason").isNotNull()))
