"""Streaming jobs that read the route log as files arrive.

Each job keeps its progress in a checkpoint folder (offsets, and state
where there is any), so a stopped job restarted on the same folders
resumes with the files it has not read yet.  ``trigger(availableNow=True)``
processes everything present and stops, which suits scheduled runs; the
same query with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affinity.functions.timeparts import utc_date
from affinity.operators import deliveries, logs
from affinity.plans.outputs import run_folder
from affinity.sources.tables import table_path

# The route_log columns of affinity.sources.tables, with the types the readers produce.
LOG_SCHEMA = ("entry_id bigint, logged_at timestamp, climb_id bigint, climb_name string, climb_grade string, "
              "user_id1 bigint, user_stars1 double, user_id2 bigint, user_stars2 double")


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The route log at ``source``, a file or a folder to which files are added, as a stream with a fixed schema."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")  # as a pattern, Spark also accepts a single file


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


ENTRY_BLOCK = 1 << 20
"""Entry ids per partition of the ingested tables."""

INGESTED = "entry_id bigint, slot int, climb_id bigint, user_id bigint, rating double, batch bigint, entry_block bigint"


def ingest_ratings(spark: SparkSession, source: str, out_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<out_dir>/ratings`` (entry_id, slot, climb_id, user_id, rating) current from the log stream.

    Per micro-batch, copies are collapsed by entry_id and entries that other
    batches have written are removed with an anti join.  Rated slots with a
    user go to the ratings table, those without to ``<out_dir>/quarantine``.

    Every batch writes a folder of its own in both tables.  A batch that is
    replayed after a stop ignores what it wrote itself and writes it anew, so
    no entry is lost or doubled wherever the stop came.  Rows are grouped by
    blocks of ``ENTRY_BLOCK`` entry ids; a batch reads back only the range of
    blocks that its entries span.
    """
    tables = {name: f"{out_dir}/{name}" for name in ("ratings", "quarantine")}

    def written(name: str) -> DataFrame:
        if not _exists(spark, tables[name]):
            return spark.createDataFrame([], INGESTED)
        return spark.read.schema(INGESTED).parquet(tables[name])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        slots = logs.entry_slots(batch).withColumn(
            "entry_block", F.floor(F.col("entry_id") / F.lit(ENTRY_BLOCK)).cast("bigint"))
        first, last = slots.agg(F.min("entry_block"), F.max("entry_block")).first()
        if first is None:
            return
        done = written("ratings").unionByName(written("quarantine")).where(
            F.col("entry_block").between(first, last) & (F.col("batch") != batch_id)).select("entry_id")
        good, bad = logs.split_userless(slots.join(done, "entry_id", "left_anti"))
        for name, rows in (("quarantine", bad.withColumn("user_id", F.lit(None).cast("bigint"))), ("ratings", good)):
            (rows.select("entry_id", "slot", "climb_id", "user_id", "rating", "entry_block").repartition("entry_block")
             .write.mode("overwrite").partitionBy("entry_block").parquet(f"{tables[name]}/batch={batch_id}"))

    stream = read_log_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint_ingest")
             .trigger(availableNow=True).start())
    _run(query)
    return written("ratings").select("entry_id", "slot", "climb_id", "user_id", "rating")


def route_log_incremental_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the route log into a ratings table that survives restarts without losing or doubling entries."""
    folder = run_folder(spark, "route_log_incremental_ingest", out_dir)
    return ingest_ratings(spark, table_path(tables_dir, "route_log"), folder)


COUNTED = "entry_id bigint, day date, n int, stars double, batch bigint, entry_block bigint"

DAY_TOTALS = "day date, n_entries bigint, n_ratings bigint, stars double, batch bigint"


def daily_counts(spark: SparkSession, source: str, out_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day of event time: distinct entries, rated slots with a user and their mean stars.

    The stream keeps no state.  Each micro-batch writes the entries it is the
    first to bring to ``<out_dir>/daily_entries`` and their totals per day to
    ``<out_dir>/daily_totals``; the result adds up the totals of all batches,
    so late rows of any age count.  Known entries are found in the written
    table, of which a batch reads only the blocks of ``ENTRY_BLOCK`` entry ids
    that it touches.  A replayed batch writes its own folders anew.
    """
    entries, totals = f"{out_dir}/daily_entries", f"{out_dir}/daily_totals"
    s1 = F.col("user_stars1").isNotNull() & F.col("user_id1").isNotNull()
    s2 = F.col("user_stars2").isNotNull() & F.col("user_id2").isNotNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = logs.distinct_entries(batch).select(
            "entry_id", utc_date("logged_at").alias("day"), (s1.cast("int") + s2.cast("int")).alias("n"),
            (F.when(s1, F.col("user_stars1")).otherwise(0.0) + F.when(s2, F.col("user_stars2")).otherwise(0.0)).alias("stars"),
            F.coalesce(F.floor(F.col("entry_id") / F.lit(ENTRY_BLOCK)).cast("bigint"), F.lit(-1)).alias("entry_block"))
        if _exists(spark, entries):
            blocks = [r.entry_block for r in counted.select("entry_block").distinct().collect()]
            known = (spark.read.schema(COUNTED).parquet(entries)
                     .where(F.col("entry_block").isin(blocks) & (F.col("batch") != batch_id))
                     .select(F.col("entry_id").alias("known_id"), F.col("entry_block").alias("known_block")))
            counted = counted.join(known, F.col("entry_id").eqNullSafe(F.col("known_id"))
                                   & (F.col("entry_block") == F.col("known_block")), "left_anti")
        own = f"{entries}/batch={batch_id}"
        counted.repartition("entry_block").write.mode("overwrite").partitionBy("entry_block").parquet(own)
        (spark.read.schema("day date, n int, stars double").parquet(own).groupBy("day")
         .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("n").alias("n_ratings"), F.sum("stars").alias("stars"))
         .write.mode("overwrite").parquet(f"{totals}/batch={batch_id}"))

    query = (read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint_daily")
             .trigger(availableNow=True).start())
    _run(query)
    if not _exists(spark, totals):
        return spark.createDataFrame([], "day date, n_entries bigint, n_ratings bigint, mean_stars double")
    return (spark.read.schema(DAY_TOTALS).parquet(totals).groupBy("day")
            .agg(F.sum("n_entries").alias("n_entries"), F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars"))
            .select("day", "n_entries", "n_ratings", F.try_divide("stars", "n_ratings").alias("mean_stars")))


def daily_log_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily entry and rating counts of the route log, computed as a stream."""
    folder = run_folder(spark, "daily_log_counts_stream", out_dir)
    return daily_counts(spark, table_path(tables_dir, "route_log"), folder)


def close_hours(entries: DataFrame, out_dir: str) -> DataFrame:
    """Rated slots per hour of event time of a stream of log entries, each hour closed once the watermark passes it.

    ``entries`` has a watermark on ``logged_at`` and each entry once.  Rows of
    an hour that the watermark has passed when they arrive are dropped (the
    allowance is the trade of completeness for bounded state), and a closed
    hour is appended once and never revised.  Hours still within the allowance
    at the end of the input stay open.  A micro-batch drops late rows by the
    watermark that the batch before it closed hours by.
    """
    slots = entries.select(
        "logged_at",
        F.inline(F.array(F.struct(F.col("user_id1").alias("u"), F.col("user_stars1").alias("stars")),
                         F.struct(F.col("user_id2").alias("u"), F.col("user_stars2").alias("stars")))))
    rated = slots.where(F.col("stars").isNotNull() & F.col("u").isNotNull())
    hourly = rated.groupBy(F.window("logged_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_ratings"))
    result_path = f"{out_dir}/hourly"
    query = (hourly.select(F.col("w.start").alias("hour"), "n_ratings")
             .writeStream.outputMode("append").format("parquet")
             .option("path", result_path)
             .option("checkpointLocation", f"{out_dir}/_checkpoint_hourly")
             .trigger(availableNow=True).start())
    _run(query)
    return entries.sparkSession.read.schema("hour timestamp, n_ratings bigint").parquet(result_path)


def hourly_ratings(spark: SparkSession, source: str, out_dir: str, lateness: str = "2 hours",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """:func:`close_hours` over the route log at ``source``; the watermark trails the newest entry by ``lateness``.

    Copies are removed within the watermark.
    """
    entries = read_log_stream(spark, source, max_files_per_trigger).withWatermark("logged_at", lateness)
    return close_hours(entries.dropDuplicatesWithinWatermark(["entry_id"]), out_dir)


def hourly_ratings_by_delivery(spark: SparkSession, delivered: DataFrame, out_dir: str,
                               lateness: str = "7 days") -> DataFrame:
    """:func:`close_hours` over delivered CSV lines, one delivery per micro-batch in the order of their ids.

    An entry counts at its first line, however often and with whatever times
    it is sent again.  New entries are first written to ``<out_dir>/arrived``,
    where later runs find them.  The stream reads announcements, a small file
    for each delivery, and joins them with that table; so a delivery is one
    step however many files hold it.  A later run on the same ``out_dir`` reads
    and announces only new deliveries.
    """
    announced, arrived = f"{out_dir}/announced", f"{out_dir}/arrived"
    new = [delivery for (delivery,) in delivered.select("delivery_id").distinct().orderBy("delivery_id").toLocalIterator()
           if not _exists(spark, f"{announced}/{delivery}/_SUCCESS")]
    kept = StructType.fromDDL(f"delivery_id bigint, {LOG_SCHEMA}, run bigint")
    if new:
        # A run that stopped before its first announcement is written anew; one that stopped later has all its entries.
        known = (spark.read.schema(kept).parquet(arrived).where(F.col("run") != new[0]) if _exists(spark, arrived)
                 else spark.createDataFrame([], kept))
        stopped = known.where(F.col("delivery_id").isin(new)).select("delivery_id").distinct()
        lines = deliveries.parse_lines(delivered.where(F.col("delivery_id").isin(new)).join(stopped, "delivery_id", "left_anti"))
        deliveries.new_arrivals(lines, known.select("entry_id")).write.mode("overwrite").parquet(f"{arrived}/run={new[0]}")
    for delivery in new:
        spark.range(delivery, delivery + 1, 1, 1).write.mode("overwrite").parquet(f"{announced}/{delivery}")
    news = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", "1").parquet(f"{announced}/*")
    entries = spark.read.schema(kept).parquet(arrived).join(F.broadcast(news), F.col("delivery_id") == F.col("id"))
    return close_hours(entries.withWatermark("logged_at", lateness), out_dir)


def hourly_ratings_watermarked_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rating counts of the delivered log; entries may be up to seven days late."""
    folder = run_folder(spark, "hourly_ratings_watermarked_stream", out_dir)
    return hourly_ratings_by_delivery(spark, spark.read.parquet(table_path(tables_dir, "log_deliveries")), folder)
