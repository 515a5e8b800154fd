"""Gap filling on the long form, per key, with ordered windows.

Each method looks at the previous and the next observed slot of the same
key. Both come from running frames (``unbounded preceding`` to the current
row) in ascending and in descending slot order, which Spark evaluates in one
pass per ordering; the windows are partitioned by the series key, so they
reuse the partitioning of the alignment step instead of shuffling again.
Observed values are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

FILL_METHODS = ("linear", "nearest", "next", "previous")


def check_fill(method: str) -> str:
    if method not in FILL_METHODS:
        raise ValueError(f"unknown fill {method!r}; use one of {list(FILL_METHODS)}")
    return method


def _neighbours(keys: Sequence[str], value_col: str) -> dict[str, Column]:
    asc = Window.partitionBy(*keys).orderBy(F.col("t").asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value_col)
    t_obs = F.when(v.isNotNull(), F.col("t"))
    return {
        "t0": F.last(t_obs, ignorenulls=True).over(asc),
        "v0": F.last(v, ignorenulls=True).over(asc),
        "t1": F.last(t_obs, ignorenulls=True).over(desc),
        "v1": F.last(v, ignorenulls=True).over(desc),
    }


def fill(
    long: DataFrame,
    keys: Sequence[str],
    method: str = "linear",
    hold_edges: bool = False,
    value_col: str = "value",
    out_col: str = "filled",
) -> DataFrame:
    """Add ``out_col``: ``value_col`` with its gaps filled by ``method``.

    - ``linear``: ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)`` between the
      previous observation ``(t0, v0)`` and the next ``(t1, v1)``.
    - ``nearest``: the closer of the two; the earlier on a tie.
    - ``next`` / ``previous``: carry the next value back / the last forward.

    Slots without the needed neighbour stay null, unless ``hold_edges``:
    then slots before the first observation take the first observed value
    and slots after the last take the last one.
    """
    check_fill(method)
    nb = _neighbours(keys, value_col)
    cols = [c for c in long.columns]
    staged = long.select(*cols, *[nb[k].alias(f"_{k}") for k in ("t0", "v0", "t1", "v1")])
    v, t = F.col(value_col), F.col("t")
    t0, v0, t1, v1 = F.col("_t0"), F.col("_v0"), F.col("_t1"), F.col("_v1")
    if method == "linear":
        guess = v0 + (v1 - v0) * (t - t0) / (t1 - t0)
    elif method == "nearest":
        guess = (
            F.when(t0.isNull(), v1)
            .when(t1.isNull(), v0)
            .when((t - t0) <= (t1 - t), v0)
            .otherwise(v1)
        )
    elif method == "next":
        guess = v1
    else:
        guess = v0
    filled = F.when(v.isNotNull(), v).otherwise(guess)
    if hold_edges:
        # Before the first observation only the next one exists, after the
        # last only the previous one.
        filled = F.when(v.isNotNull(), v).when(t0.isNull(), v1).when(t1.isNull(), v0).otherwise(guess)
    return staged.select(*cols, filled.alias(out_col))
