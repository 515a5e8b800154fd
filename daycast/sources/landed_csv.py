"""Headed CSV files delivered as text lines ``(file_name, line_no, line)``.

Each file's first line is its header; fields are bound to ``ACPT_DATE``,
``key`` and ``DCLR_USD_PRC`` by the header's names, in whatever order the
file lists them. Lines are split on commas outside double quotes, quoted
fields are unquoted (``""`` inside means ``"``), a trailing carriage return
and a leading byte-order mark are removed. Lines whose field count is not
three, or whose time cannot be read, are reported by :func:`quarantine`.

The header of every file is joined to its data lines by file name. Headers
are a small fraction of the lines, and adaptive execution turns the join
into a broadcast once it has measured them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from daycast.functions.prices import parse_price

TIME_FIELD = "ACPT_DATE"
KEY_FIELD = "key"
PRICE_FIELD = "DCLR_USD_PRC"

# A field separator: a comma followed by an even number of double quotes up
# to the end of the line, i.e. a comma outside any quoted field.
# Possessive, so that long quoted fields need no stack.
_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Array of unquoted fields of one CSV line."""
    return F.transform(F.split(line, _SEPARATOR, -1), _unquote)


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(x)


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as a wall-clock
    timestamp; null for anything else, including impossible dates."""

    def part(pattern, i):
        return F.regexp_extract(text, pattern, i).cast("int")

    full = F.try_make_timestamp_ntz(
        part(_DATETIME, 1), part(_DATETIME, 2), part(_DATETIME, 3),
        part(_DATETIME, 4), part(_DATETIME, 5), part(_DATETIME, 6).cast("decimal(16,6)"),
    )
    day = F.try_make_timestamp_ntz(part(_DATE, 1), part(_DATE, 2), part(_DATE, 3), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(_DATETIME), full).when(text.rlike(_DATE), day)


def _headers(lines: DataFrame) -> DataFrame:
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(_strip_cr(F.col("line")), "^\ufeff", "").alias("_h")
    )
    names = split_fields(F.col("_h"))
    return head.select(
        "file_name",
        F.array_position(names, TIME_FIELD).cast("int").alias("_i_time"),
        F.array_position(names, KEY_FIELD).cast("int").alias("_i_key"),
        F.array_position(names, PRICE_FIELD).cast("int").alias("_i_price"),
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    body = lines.where(F.col("line_no") > 1).withColumn("_l", _strip_cr(F.col("line")))
    body = body.where(F.col("_l") != "")
    fields = split_fields(F.col("_l"))
    body = body.withColumn("_f", fields)
    heads = _headers(lines)
    return body.join(heads, "file_name", "left")


def _field(i: str) -> Column:
    return F.when(F.col(i).isNotNull() & (F.col(i) > 0), F.try_element_at(F.col("_f"), F.col(i)))


def _typed(joined: DataFrame) -> DataFrame:
    time_text = _field("_i_time")
    key_text = _field("_i_key")
    return joined.select(
        "file_name", "line_no", "line", F.size("_f").alias("_n"),
        time_text.alias("_time_text"),
        parse_time(time_text).alias("acpt_date"),
        F.when(key_text != "", key_text).alias("key"),
        parse_price(_field("_i_price")).alias("price"),
    )


def scan(lines: DataFrame) -> DataFrame:
    """Observation rows ``(file_name, line_no, acpt_date, key, price)``."""
    typed = _typed(_data_lines(lines))
    return typed.where(F.col("_n") == 3).select("file_name", "line_no", "acpt_date", "key", "price")


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read: ``field_count`` or ``bad_time``."""
    typed = _typed(_data_lines(lines))
    reason = (
        F.when(F.col("_n") != 3, F.lit("field_count"))
        .when(
            F.col("_time_text").isNotNull() & (F.col("_time_text") != "") & F.col("acpt_date").isNull(),
            F.lit("bad_time"),
        )
    )
    return typed.select("file_name", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())
