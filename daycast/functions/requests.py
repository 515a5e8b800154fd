"""Checks on forecast requests, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MODELS = ("holtwinters", "arima")
MODEL_TYPES = ("additive", "multiplicative")
FILLS = ("linear", "nearest", "next", "previous")
REDUCERS = ("sum", "avg", "min", "max")


def refusal_reason() -> Column:
    """The first reason a request row is refused, or null.

    Names must match exactly (case and spaces matter), except the model
    type, which ignores case.
    """
    hw = F.col("model") == F.lit("holtwinters")
    return (
        F.when(F.col("model").isNull() | ~F.col("model").isin(*MODELS), F.lit("model"))
        .when(hw & (F.lower(F.col("model_type")).isNull() | ~F.lower(F.col("model_type")).isin(*MODEL_TYPES)), F.lit("model_type"))
        .when(hw & (F.col("period").isNull() | (F.col("period") < 1)), F.lit("period"))
        .when(F.col("horizon").isNull() | (F.col("horizon") < 1), F.lit("horizon"))
        .when(F.col("fill").isNull() | ~F.col("fill").isin(*FILLS), F.lit("fill"))
        .when(F.col("reducer").isNull() | ~F.col("reducer").isin(*REDUCERS), F.lit("reducer"))
        .when(
            F.col("window_start").isNull() | F.col("window_end").isNull() | (F.col("window_end") < F.col("window_start")),
            F.lit("window"),
        )
    )
