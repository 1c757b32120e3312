"""Small table-shaping steps the analytics share.

Each is one Spark projection or filter; they exist so that jobs name the
step they take (place a column, pick the measures, trim to a start year) rather than repeat column lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def insert_column_after(df: DataFrame, after: str, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as ``name`` right after the column ``after``."""
    cols = []
    for c in df.columns:
        if c == name:
            continue
        cols.append(F.col(c))
        if c == after:
            cols.append(expr.alias(name))
    return df.select(*cols)


def float_columns(df: DataFrame) -> list[str]:
    """Names of the floating-point columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def filter_start_year(df: DataFrame, start_year: int | None, time_col: str = "period") -> DataFrame:
    """Rows from ``start_year`` on, inclusive; ``None`` keeps all rows."""
    if start_year is None:
        return df
    return df.where(F.year(time_col) >= F.lit(start_year))
