"""Text forms of values."""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, functions as F


def _shortest_texts(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; real NaN never reaches this function.
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


@functools.cache
def _shortest_udf():
    return F.pandas_udf(_shortest_texts, "string")


def shortest_decimal(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Java 17's ``Double.toString`` (Spark's cast) sometimes adds a digit, so
    finite values are formatted in Arrow batches with Python's shortest
    round-trip form. NaN and infinities are written ``NaN``, ``Infinity``
    and ``-Infinity``; null stays null.
    """
    v = x.cast("double")
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("Infinity"))
        .when(v == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(_shortest_udf()(v))
    )
