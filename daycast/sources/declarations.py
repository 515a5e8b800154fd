"""Customs declaration lines: typed prices, current revisions, quarantine.

Every declaration line may arrive several times: as exact repeats and as
amendments with a higher ``revision``. The *current* row of a line is the one
with the highest revision; exact repeats count once. Deduplication is a
grouped ``max`` over ``(decl_no, line_no)`` whose partial aggregation runs
before the shuffle, so even a very large group of repeated rows collapses on
the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from daycast.functions.prices import parse_price

LINE_KEY = ["decl_no", "line_no"]

INGEST_COLUMNS = [
    "decl_no",
    "line_no",
    "revision",
    "acpt_date",
    "key",
    "price",
    "loaded_at",
    "usable",
]


def with_price(declarations: DataFrame) -> DataFrame:
    """Add ``price`` (double) parsed from ``dclr_usd_prc`` by the price rule."""
    return declarations.withColumn("price", parse_price(F.col("dclr_usd_prc")))


def cast_value(declarations: DataFrame) -> DataFrame:
    """Every row, repeats included: line identity and the parsed price."""
    return declarations.select(
        "decl_no", "line_no", "revision", parse_price(F.col("dclr_usd_prc")).alias("price")
    )


def latest_revision(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per declaration line: ``columns`` of its highest revision.

    Rows equal in ``(decl_no, line_no, revision)`` are identical copies, so
    the struct maximum picks a well-defined row.
    """
    payload = [c for c in columns if c not in LINE_KEY and c != "revision"]
    best = F.max(F.struct("revision", *payload)).alias("_cur")
    return rows.groupBy(*LINE_KEY).agg(best).select(
        *LINE_KEY, *[F.col(f"_cur.{c}").alias(c) for c in ["revision", *payload]]
    )


def current_lines(
    declarations: DataFrame,
    columns: list[str] | None = None,
    where: F.Column | None = None,
) -> DataFrame:
    """Current row per line with a typed ``price``.

    ``columns`` limits what is carried through the shuffle; by default the
    columns needed for series work: time, key and price.

    With ``where`` (a predicate on raw columns, such as a time window) only
    current rows satisfying it are returned, without deduplicating the whole
    table: each line's highest revision comes from a narrow scan of the
    three identity columns (a hash aggregate), while only rows matching
    ``where`` (a filter that reaches the file scan) are deduplicated and
    kept if they carry that revision. Both sides are partitioned by line, so
    the join adds no exchange.
    """
    if columns is None:
        columns = ["acpt_date", "key", "price"]
    rows = declarations if where is None else declarations.where(where)
    if "price" in columns:
        rows = rows.withColumn("price", parse_price(F.col("dclr_usd_prc")))
    payload = [c for c in columns if c != "revision"]
    rows = rows.select(*LINE_KEY, "revision", *payload)
    cur = latest_revision(rows, ["revision", *payload])
    if where is not None:
        top = declarations.groupBy(*LINE_KEY).agg(F.max("revision").alias("_top"))
        cur = cur.join(top, LINE_KEY, "inner").where(F.col("revision") == F.col("_top")).drop("_top")
    return cur.select(*LINE_KEY, *columns)


def usable_flag() -> F.Column:
    return F.col("acpt_date").isNotNull() & F.col("key").isNotNull() & F.col("price").isNotNull()


def ingest(declarations: DataFrame) -> DataFrame:
    """Current rows in the ingest shape, with ``usable`` set."""
    cur = current_lines(declarations, ["revision", "acpt_date", "key", "price", "loaded_at"])
    return cur.select(*INGEST_COLUMNS[:-1], usable_flag().alias("usable"))


def quarantine_reason() -> F.Column:
    """First reason a current row cannot be used, else null."""
    return (
        F.when(F.col("acpt_date").isNull(), F.lit("no_time"))
        .when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
    )


def quarantine(current: DataFrame) -> DataFrame:
    """Unusable current rows with the first reason."""
    return current.where(~F.col("usable")).withColumn("reason", quarantine_reason())


def upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw declaration rows into a current table.

    ``current`` has the ingest shape; ``batch`` is raw rows. The result keeps,
    per line, the highest revision over both. Merging the same batch twice, or
    batches in any order, gives the same table.
    """
    fresh = ingest(batch)
    both = current.select(*INGEST_COLUMNS).unionByName(fresh.select(*INGEST_COLUMNS))
    merged = latest_revision(both, INGEST_COLUMNS)
    return merged.select(*INGEST_COLUMNS)


# Reference SQL: the current row per declaration line, over a view named
# ``declarations``.
CURRENT_LINES_SQL = r"""
WITH typed AS (
  SELECT *, CASE
      WHEN regexp_matches(trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN CAST(trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
      WHEN trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'Infinity' THEN CAST('Infinity' AS DOUBLE)
      WHEN trim(dclr_usd_prc, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
    END AS price
  FROM declarations
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decl_no, line_no ORDER BY revision DESC) AS rn
  FROM typed
)
SELECT decl_no, line_no, revision, acpt_date, key, price, loaded_at,
       (acpt_date IS NOT NULL AND key IS NOT NULL AND price IS NOT NULL) AS usable
FROM ranked WHERE rn = 1
"""
