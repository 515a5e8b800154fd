"""Keep daily series, model state and forecasts current as rows arrive.

Declaration rows stream in (in load order, possibly late, possibly repeated
or amended). The job has two parts:

1. A streaming aggregate by declaration line remembers each line's current
   revision and the key-days that the line has ever been on. A batch gives its
   lines as *changes*: the current row, plus a tombstone for each key-day that
   the line has left. The state lives in the stream's checkpoint, so a restart
   continues from the last committed batch.
2. ``foreachBatch`` appends the changes to a line log partitioned by month
   and recomputes only the key-days of the days the batch touched, reading
   only the month folders of those days. Every batch's output is committed as a
   new version keyed by batch id; replaying a batch after a stop writes the
   same rows again and readers keep one version per batch, so nothing is
   lost or counted twice.

Optionally, the keys touched in the training window get their Holt-Winters
state (and forecasts) recomputed from the updated daily sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from daycast.functions.calendar import Calendar
from daycast.functions.prices import parse_price
from daycast.operators import holt_winters as HW
from daycast.plans.prepare import prepared_packed
from daycast.sources.store import read_latest, version_path, write_version

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("decl_no", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("live", T.BooleanType()),
    ]
)
LOG_SCHEMA = T.StructType(
    CHANGE_SCHEMA.fields + [T.StructField("batch_id", T.LongType()), T.StructField("month", T.DateType())]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("priced", T.LongType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: With it, a batch stores the lines that it changed, not the files of the whole state.
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
#: Model status of a key that no longer has a line in the window.
GONE = "gone"


def _month(day):
    """First day of the month: the folder a day's rows are stored under."""
    return F.trunc(day, "MM")


def current_rows(rows: DataFrame) -> DataFrame:
    """Each arriving declaration line with its current row ``now`` and all its key-days, ``places``."""
    row = F.struct("revision", "key", F.to_date("acpt_date").alias("day"), parse_price(F.col("dclr_usd_prc")).alias("price"))
    typed = rows.select("decl_no", "line_no", row.alias("row"))
    places = F.collect_set(F.struct("row.key", "row.day")).alias("places")
    return typed.groupBy("decl_no", "line_no").agg(F.max("row").alias("now"), places)


def line_changes(lines: DataFrame) -> DataFrame:
    """Changes (see module notes) of the lines of :func:`current_rows`."""
    now = F.col("now")
    left = F.filter("places", lambda p: ~(p["key"].eqNullSafe(now["key"]) & p["day"].eqNullSafe(now["day"])))
    live = F.struct(now["key"].alias("key"), now["day"].alias("day"), now["price"].alias("price"), F.lit(True).alias("live"))
    gone = F.transform(left, lambda p: F.struct(p["key"].alias("key"), p["day"].alias("day"), F.lit(None).cast("double").alias("price"), F.lit(False).alias("live")))
    rows = lines.select("decl_no", "line_no", now["revision"].alias("revision"), F.explode(F.concat(F.array(live), gone)).alias("c"))
    return rows.select("decl_no", "line_no", "revision", "c.*").select(*CHANGE_SCHEMA.names)


def recompute_days(log: DataFrame, days: list) -> DataFrame:
    """``(key, day, lines, priced, sum_value)`` of current lines on ``days``.

    The log holds, per line, every version and tombstone; per line the
    highest revision wins (a live row over a tombstone of equal revision).
    """
    part = log.where(F.col("day").isin(days))
    cur = part.groupBy("decl_no", "line_no").agg(
        F.max(F.struct("revision", "live", "key", "day", "price")).alias("c")
    ).select("c.*").where(F.col("live"))
    return cur.groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price").alias("priced"),
        F.sum("price").alias("sum_value"),
    )


class DeclarationStream:
    """State folders and batch logic of one streaming job.

    ``state_dir`` must be on storage every executor shares. With ``window``
    set, Holt-Winters state is refreshed per touched key (``model_type``,
    ``period``, fixed ``params``) and, with ``horizon``, forecasts too.
    """

    def __init__(
        self,
        state_dir: str,
        window: Calendar | None = None,
        model_type: str = "multiplicative",
        period: int = 7,
        params=(0.3, 0.1, 0.1),
        horizon: int | None = None,
    ):
        self.state_dir = state_dir.rstrip("/")
        self.window = window
        self.model_type = model_type
        self.period = period
        self.params = params
        self.horizon = horizon

    @property
    def log_dir(self):
        return f"{self.state_dir}/line_log"

    @property
    def daily_dir(self):
        return f"{self.state_dir}/daily"

    @property
    def model_dir(self):
        return f"{self.state_dir}/models"

    def _batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        part = str(batch_id)
        tagged = line_changes(lines).withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("month", _month(F.col("day")))
        version = write_version(tagged, self.log_dir, part=part, partition_by=["month"])
        # This batch's changes, read back from the folder just written.
        mine = spark.read.schema(LOG_SCHEMA).parquet(version_path(self.log_dir, part, version))
        log = read_latest(spark, self.log_dir, LOG_SCHEMA)
        # The days one batch touches are bounded by the calendar, not by rows.
        days = [r["day"] for r in mine.where(F.col("day").isNotNull()).select("day").distinct().collect()]
        if not days:
            return
        months = sorted({d.replace(day=1) for d in days})
        log = log.where(F.col("month").isin(months))
        fresh = recompute_days(log, days)
        # Repeats and older revisions bring up lines whose current row is already known: they change nothing.
        known = log.where(F.col("batch_id") < batch_id).select("decl_no", "line_no", "revision")
        news = mine.where(F.col("day").isNotNull()).join(known, ["decl_no", "line_no", "revision"], "left_anti")
        touched = news.select("key", "day").distinct()
        cond = touched["key"].eqNullSafe(fresh["key"]) & (touched["day"] == fresh["day"])
        out = touched.join(fresh, cond, "left").select(
            touched["key"], touched["day"],
            F.coalesce(fresh["lines"], F.lit(0)).cast("long").alias("lines"),
            F.coalesce(fresh["priced"], F.lit(0)).cast("long").alias("priced"),
            fresh["sum_value"],
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        version = write_version(out.withColumn("month", _month(F.col("day"))), self.daily_dir, part=part, partition_by=["month"])
        if self.window is not None:
            self._refresh_models(spark, spark.read.schema(DAILY_SCHEMA).parquet(version_path(self.daily_dir, part, version)), batch_id)

    def _refresh_models(self, spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        cal = self.window
        inside = (F.col("day") >= F.lit(cal.first_day)) & (F.col("day") <= F.lit(cal.last_day))
        keys = touched.where(inside).select("key").distinct()
        if keys.isEmpty():
            return
        daily = daily_view(spark, self.daily_dir, cal.first_day, cal.last_day)
        daily = daily.join(keys, daily["key"].eqNullSafe(keys["key"]), "left_semi")
        obs = daily.select("key", F.col("day").cast("timestamp_ntz").alias("ts"), F.col("sum_value").alias("value"))
        packed = prepared_packed(obs, cal, ["key"], self.model_type, self.period)
        table = HW.fit_models(packed, ["key"], self.model_type, self.period, self.params, self.horizon or 1, partitions=False)
        out = table.select("key", "status", "alpha", "beta", "gamma", "level", "trend", "season", "forecast")
        # Amendments can move every line of a key elsewhere; its earlier model no longer holds.
        left = daily.select(F.col("key").alias("has_rows")).distinct()
        gone = keys.join(left, F.col("key").eqNullSafe(F.col("has_rows")), "left_anti").withColumn("status", F.lit(GONE))
        out = out.unionByName(gone, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_version(out, self.model_dir, part=str(batch_id))

    def start(self, rows: DataFrame, available_now: bool = True, query_name: str | None = None):
        """Start the stream over streaming declaration rows."""
        writer = (
            current_rows(rows)
            .writeStream.foreachBatch(self._batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        # The state has an entry for every line: more than fits in memory. A query keeps the settings it started with.
        conf = rows.sparkSession.conf
        unset = {k: v for k, v in {STATE_STORE: ON_DISK, CHANGES_ONLY: "true"}.items() if conf.get(k, None) is None}
        for name, value in unset.items():
            conf.set(name, value)
        try:
            return writer.start()
        finally:
            for name in unset:
                conf.unset(name)


def daily_view(spark: SparkSession, daily_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Latest row per key-day across batches; key-days without lines are dropped.

    With ``first_day``/``last_day`` only the month folders of that range are
    read.
    """
    rows = read_latest(spark, daily_dir, DAILY_SCHEMA)
    if first_day is not None and last_day is not None:
        rows = rows.where(
            F.col("month").between(F.lit(first_day.replace(day=1)), F.lit(last_day.replace(day=1)))
            & F.col("day").between(F.lit(first_day), F.lit(last_day))
        )
    latest = rows.groupBy("key", "day").agg(
        F.max(F.struct("batch_id", "lines", "priced", "sum_value")).alias("r")
    )
    return latest.select("key", "day", "r.lines", "r.priced", "r.sum_value").where(F.col("lines") > 0)


def model_view(spark: SparkSession, model_dir: str) -> DataFrame:
    """Latest model row per key across batches."""
    rows = read_latest(spark, model_dir)
    latest = rows.groupBy("key").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "key"]), F.col("batch_id")).alias("r"))
    return latest.select("key", "r.*")


def declaration_rows(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Declaration rows arriving as parquet files under ``landing_dir``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def span_filter(first_day, last_day):
    return (F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))


