"""Declared price text to double."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_price(text: Column) -> Column:
    """The price rule for declared values received as text.

    Surrounding white space is removed. A decimal number gives that double,
    ``Infinity`` and ``-Infinity`` give infinities, and everything else (null,
    empty, ``NaN``, ``1,250.00``, ``USD 40``) gives null. Zero and negative
    numbers are kept. Never fails on bad text.
    """
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (
        F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
        .when(s == F.lit("Infinity"), F.lit(float("inf")))
        .when(s == F.lit("-Infinity"), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
