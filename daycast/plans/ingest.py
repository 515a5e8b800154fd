"""Declaration ingest, observation shape and table-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import series as S
from daycast.sources import declarations as decl
from daycast.sources.store import read_latest, write_version
from daycast.sources.tables import read_table
from daycast.plans.reference_sql_parts import CURRENT_CTE

# The span the declarations cover; rows dated outside it are typing errors.
SPAN_FIRST_DAY = "2017-01-01"
SPAN_LAST_DAY = "2018-12-31"
# Training window of the zoned-instant example, floored to whole days.
WINDOW_START = "2017-12-31 15:00:00"
WINDOW_END = "2018-05-23 15:00:00"
ALL_LINES = "all_lines"


def cast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declaration row (repeats included) with its price as a double."""
    return decl.cast_value(read_table(spark, data_dir, "declarations"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return decl.ingest(read_table(spark, data_dir, "declarations"))


def ingest_to(spark: SparkSession, data_dir: str, table_dir: str) -> str:
    """Write the current rows and the quarantine as new versions of two tables.

    Each run writes a fresh version and commits it last, so a rerun after a
    stop never mixes partial output with complete output. Returns the
    version written.
    """
    cur = current(spark, data_dir)
    version = write_version(cur, f"{table_dir}/current")
    write_version(decl.quarantine(cur), f"{table_dir}/quarantine", version)
    return version


def declaration_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per declaration line with typed price and ``usable``.

    The rows are written as a table (with unusable rows also quarantined)
    and read back from it.
    """
    from daycast.session import new_job_dir

    table_dir = table_dir or new_job_dir(spark, "declarations")
    ingest_to(spark, data_dir, table_dir)
    return read_latest(spark, f"{table_dir}/current")


# Batches of the upsert example: rows loaded before this instant form the
# stored table; the rest arrive as the new batch.
UPSERT_SPLIT = "2018-07-01 00:00:00"


def declaration_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge a later batch of rows into the stored current table.

    The table is stored from rows loaded before the split; the batch of rows
    loaded on or after it is merged in and the merged table is committed as
    a new version.
    """
    from daycast.functions.calendar import ntz
    from daycast.session import new_job_dir

    table_dir = table_dir or new_job_dir(spark, "declarations-upsert")
    raw = read_table(spark, data_dir, "declarations")
    early = raw.where(F.col("loaded_at") < ntz(UPSERT_SPLIT))
    late = raw.where(~(F.col("loaded_at") < ntz(UPSERT_SPLIT)))
    write_version(decl.ingest(early), f"{table_dir}/current")
    merged = decl.upsert(read_latest(spark, f"{table_dir}/current"), late)
    write_version(merged, f"{table_dir}/current")
    return read_latest(spark, f"{table_dir}/current")


def bind_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines as ``(key, ts, value)``; nothing filtered or combined."""
    cur = decl.current_lines(read_table(spark, data_dir, "declarations"))
    return S.bind_observations(cur, "acpt_date", "price", ["key"])


def constant_key(spark: SparkSession, data_dir: str, label: str = ALL_LINES) -> DataFrame:
    """Current lines as one series labelled ``label``."""
    return S.constant_key(bind_observations(spark, data_dir), label).select("key", "ts", "value")


def training_window(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Observations whose time falls on a window day (bounds floored to midnight)."""
    cal = Calendar.daily(start, end)
    raw = read_table(spark, data_dir, "declarations")
    cur = decl.current_lines(raw, where=cal.contains(F.col("acpt_date")))
    return S.bind_observations(cur, "acpt_date", "price", ["key"])


def _span_lines(spark, data_dir, columns):
    # The span holds nearly every row, so deduplicating first and filtering
    # after is cheaper here than pushing the span to the scan.
    cal = Calendar.daily(SPAN_FIRST_DAY, SPAN_LAST_DAY)
    cur = decl.current_lines(read_table(spark, data_dir, "declarations"), columns)
    return cur.where(cal.contains(F.col("acpt_date"))).withColumn("day", F.to_date("acpt_date"))


def key_day_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed key-day over the whole span: count, sum, mean, min, max."""
    rows = _span_lines(spark, data_dir, ["acpt_date", "key", "price"])
    return rows.groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price").alias("priced"),
        F.sum("price").alias("sum_value"),
        F.avg("price").alias("avg_value"),
        F.min("price").alias("min_value"),
        F.max("price").alias("max_value"),
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_hours: int = 48) -> DataFrame:
    """Per acceptance day: lines, lines loaded over 48 hours late, share, worst delay."""
    rows = _span_lines(spark, data_dir, ["acpt_date", "loaded_at"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("acpt_date"), F.col("loaded_at"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay_us > F.lit(late_hours * 3600 * 1_000_000), F.lit(1))).alias("late_lines"),
        F.max(delay_us).alias("_max_us"),
    )
    return per_day.select(
        "day", "lines", "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_share"),
        F.floor(F.col("_max_us") / F.lit(86400 * 1_000_000)).cast("int").alias("max_delay_days"),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declaration keys missing from the catalog, and catalog keys never declared.

    One full outer join of the per-key line counts with the catalog keys; a
    null key never matches and is reported as ``no_key``.
    """
    cur = decl.current_lines(read_table(spark, data_dir, "declarations"), ["key"])
    counts = cur.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    catalog = (
        read_table(spark, data_dir, "series_catalog")
        .select(F.col("series_key").alias("key"), F.lit(True).alias("_listed"))
        .dropDuplicates(["key"])
    )
    both = counts.join(catalog, "key", "full_outer")
    side = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("lines").isNull(), F.lit("unseen"))
    )
    out = both.select("key", side.alias("side"), F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))
    return out.where(F.col("side").isNotNull())


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key over the span: active range, observed days and spread of daily sums."""
    daily = key_day_reducers(spark, data_dir)
    v = F.col("sum_value")
    good = daily.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return good.groupBy("key").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg(v).alias("mean_daily"),
        F.stddev_samp(v).alias("sd_daily"),
        F.min(v).alias("min_daily"),
        F.max(v).alias("max_daily"),
    )


# Quantiles of the price report and the sketch accuracy behind them: a rank
# error of at most n / 2000, a twentieth of the one percent allowed.
QUANTILES = (0.25, 0.5, 0.75, 0.99)
SKETCH_ACCURACY = 2000


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of line prices per key.

    ``percentile_approx`` merges per-partition sketches, so a key holding a
    large share of all lines is summarised without gathering its values.
    """
    cur = decl.current_lines(read_table(spark, data_dir, "declarations"), ["key", "price"])
    p = F.col("price")
    good = cur.where(p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))))
    agg = good.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(QUANTILES), SKETCH_ACCURACY).alias("_q"),
    )
    return agg.select(
        "key", "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75", "q99"))],
    )



# Reference SQL of the ingest and profile jobs (DuckDB, views named after the tables).
CAST_VALUE_SQL = """
SELECT decl_no, line_no, revision, CASE
    WHEN regexp_matches(trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN CAST(trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
    WHEN trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'Infinity' THEN CAST('Infinity' AS DOUBLE)
    WHEN trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
  END AS price
FROM declarations
"""

BIND_OBSERVATIONS_SQL = "WITH " + CURRENT_CTE + " SELECT key, acpt_date AS ts, price AS value FROM cur"

CONSTANT_KEY_SQL = "WITH " + CURRENT_CTE + " SELECT 'all_lines' AS key, acpt_date AS ts, price AS value FROM cur"

TRAINING_WINDOW_SQL = "WITH " + CURRENT_CTE + """
SELECT key, acpt_date AS ts, price AS value FROM cur
WHERE acpt_date >= TIMESTAMP '2017-12-31 00:00:00' AND acpt_date < TIMESTAMP '2018-05-24 00:00:00'
"""

_SPAN_CTES = CURRENT_CTE + """,
span AS (
  SELECT *, CAST(acpt_date AS DATE) AS day FROM cur
  WHERE acpt_date >= TIMESTAMP '2017-01-01 00:00:00' AND acpt_date < TIMESTAMP '2019-01-01 00:00:00'
)"""

KEY_DAY_REDUCERS_SQL = "WITH " + _SPAN_CTES + """
SELECT key, day, count(*) AS lines, count(price) AS priced, sum(price) AS sum_value, avg(price) AS avg_value,
       min(price) AS min_value, max(price) AS max_value
FROM span GROUP BY key, day
"""

LATE_ARRIVALS_SQL = "WITH " + _SPAN_CTES + """
SELECT day, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(acpt_date) > CAST(172800000000 AS BIGINT)) AS late_lines,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(acpt_date) > CAST(172800000000 AS BIGINT)) / count(*) AS late_share,
  CAST(floor(max(epoch_us(loaded_at) - epoch_us(acpt_date)) / 86400000000.0) AS INTEGER) AS max_delay_days
FROM span GROUP BY day
"""

CATALOG_COVERAGE_SQL = "WITH " + CURRENT_CTE + """,
counts AS (SELECT key, count(*) AS lines FROM cur GROUP BY key)
SELECT key, 'unlisted' AS side, lines FROM counts
WHERE key IS NOT NULL AND key NOT IN (SELECT series_key FROM series_catalog)
UNION ALL
SELECT DISTINCT series_key AS key, 'unseen' AS side, CAST(0 AS BIGINT) AS lines FROM series_catalog
WHERE series_key NOT IN (SELECT key FROM counts WHERE key IS NOT NULL)
UNION ALL
SELECT key, 'no_key' AS side, lines FROM counts WHERE key IS NULL
"""

SERIES_PROFILE_SQL = "WITH " + _SPAN_CTES + """,
daily AS (SELECT key, day, sum(price) AS v FROM span GROUP BY key, day)
SELECT key, min(day) AS first_day, max(day) AS last_day, count(*) AS days, avg(v) AS mean_daily,
       stddev_samp(v) AS sd_daily, min(v) AS min_daily, max(v) AS max_daily
FROM daily WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) GROUP BY key
"""
