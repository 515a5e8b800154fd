"""Shared building blocks of the reference SQL constants (DuckDB dialect).

Each reference query runs over views named after the tables. These
fragments are common table expressions that several constants share.
"""

from daycast.sources.declarations import CURRENT_LINES_SQL

# Current lines (highest revision per declaration line) with typed price.
CURRENT_CTE = "cur AS (" + CURRENT_LINES_SQL + ")"

# Daily sums of the standard window (2018-01-01..2018-06-30) on every day of
# every key with a line inside it.
ALIGNED_CTES = CURRENT_CTE + """,
inside AS (
  SELECT key, CAST(acpt_date AS DATE) AS day, price FROM cur
  WHERE acpt_date >= TIMESTAMP '2018-01-01 00:00:00' AND acpt_date < TIMESTAMP '2018-07-01 00:00:00'
),
keys AS (SELECT DISTINCT key FROM inside),
days AS (SELECT CAST(range AS INTEGER) AS t, CAST(DATE '2018-01-01' + CAST(range AS INTEGER) AS DATE) AS day FROM range(181)),
sums AS (SELECT key, day, sum(price) AS value FROM inside GROUP BY key, day),
aligned AS (
  SELECT k.key, d.day, d.t, s.value
  FROM keys k CROSS JOIN days d
  LEFT JOIN sums s ON s.key IS NOT DISTINCT FROM k.key AND s.day = d.day
)"""

# Previous and next observed day of every aligned row.
NEIGHBOURS_CTES = ALIGNED_CTES + """,
nb AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN t END IGNORE NULLS) OVER w_prev AS t0,
    last_value(value IGNORE NULLS) OVER w_prev AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN t END IGNORE NULLS) OVER w_next AS t1,
    first_value(value IGNORE NULLS) OVER w_next AS v1
  FROM aligned
  WINDOW w_prev AS (PARTITION BY key ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY key ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

LINEAR_FILL = "v0 + (v1 - v0) * (t - t0) / (t1 - t0)"

# The prepared series: linear fill with the edges held.
PREPARED_CTES = NEIGHBOURS_CTES + """,
prepared AS (
  SELECT key, day, t, value,
    CASE WHEN value IS NOT NULL THEN value WHEN t0 IS NULL THEN v1 WHEN t1 IS NULL THEN v0
         ELSE """ + LINEAR_FILL + """ END AS filled
  FROM nb
),
status AS (
  SELECT key,
    CASE WHEN count(value) = 0 THEN 'has_gaps'
         WHEN bool_or(isnan(filled) OR isinf(filled)) THEN 'non_finite' ELSE 'ok' END AS additive,
    CASE WHEN count(value) = 0 THEN 'has_gaps'
         WHEN bool_or(isnan(filled) OR isinf(filled)) THEN 'non_finite'
         WHEN bool_or(filled <= 0) THEN 'non_positive' ELSE 'ok' END AS multiplicative,
    CAST(count(value) AS INTEGER) AS observed
  FROM prepared GROUP BY key
),
observed_series AS (
  SELECT p.* FROM prepared p JOIN status s ON s.key IS NOT DISTINCT FROM p.key WHERE s.observed > 0
)"""


def holt_winters_ctes(model_type: str, alpha: str = "0.3", beta: str = "0.1", gamma: str = "0.1") -> str:
    """Common table expressions of the Holt-Winters recursion, period 7.

    Defines ``init`` (starting level, trend and seasons per key whose status
    for ``model_type`` is ok) and ``rec`` (one row per key and step ``t``
    from 6 to 180 with level ``L``, trend ``B``, the last seven seasons
    ``ring`` in time order, the season ``seas`` and ``fitted`` value of step ``t``, and
    the running ``sse``).
    """
    mult = model_type == "multiplicative"
    op = "*" if mult else "+"
    inv = "/" if mult else "-"
    a, b, g = (f"CAST({x} AS DOUBLE)" for x in (alpha, beta, gamma))
    detr = "CASE WHEN m <> 0 THEN y / m END" if mult else "y - m"
    norm = "f / avg(f) OVER (PARTITION BY key)" if mult else "f - avg(f) OVER (PARTITION BY key)"
    return PREPARED_CTES + f""",
first_ AS (
  SELECT key, t, filled AS y,
    CASE WHEN t BETWEEN 3 AND 10 THEN avg(filled) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS m
  FROM prepared WHERE t < 14
),
fig AS (SELECT key, t % 7 AS phase, avg({detr}) AS f FROM first_ WHERE m IS NOT NULL GROUP BY key, t % 7),
seasons AS (SELECT key, list(sv ORDER BY phase) AS ring FROM (SELECT key, phase, {norm} AS sv FROM fig) GROUP BY key),
line AS (SELECT key, regr_intercept(m, t - 2) AS L, regr_slope(m, t - 2) AS B FROM first_ WHERE m IS NOT NULL GROUP BY key),
init AS (
  SELECT l.key, l.L, l.B, s.ring FROM line l
  JOIN seasons s ON s.key IS NOT DISTINCT FROM l.key
  JOIN status st ON st.key IS NOT DISTINCT FROM l.key
  WHERE st.{model_type} = 'ok'
),
rec AS (
  SELECT key, 6 AS t, L, B, ring, CAST(NULL AS DOUBLE) AS seas, CAST(NULL AS DOUBLE) AS fitted, CAST(0 AS DOUBLE) AS sse FROM init
  UNION ALL
  SELECT key, t, L2 AS L, {b} * (L2 - L) + (1.0 - {b}) * B AS B,
         list_concat(ring[2:7], [{g} * (y {inv} L2) + (1.0 - {g}) * ring[1]]) AS ring,
         {g} * (y {inv} L2) + (1.0 - {g}) * ring[1] AS seas,
         fitted, sse + (y - fitted) * (y - fitted) AS sse
  FROM (
    SELECT r.key, r.t + 1 AS t, r.L, r.B, r.ring, p.filled AS y,
           (r.L + r.B) {op} r.ring[1] AS fitted,
           {a} * (p.filled {inv} r.ring[1]) + (1.0 - {a}) * (r.L + r.B) AS L2,
           r.sse
    FROM rec r JOIN prepared p ON p.key IS NOT DISTINCT FROM r.key AND p.t = r.t + 1
    WHERE r.t < 180
  )
)"""
