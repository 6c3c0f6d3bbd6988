"""Structured Streaming over the reading feed.

Files landing in the feed folder are read as a stream with the feed's
explicit schema. Each micro-batch is handed to ``foreachBatch``, which
writes the batch's increment of the target table under a version equal to
the micro-batch id and then commits it. Spark's checkpoint replays an
unfinished micro-batch with the same id and the same files after a restart;
the replay writes the same rows as a new attempt of that version, and
readers take one committed attempt per version: nothing is lost or doubled.

The summaries kept are mergeable partials (current-version maxima, sums
and counts), so late readings, even weeks after their day, simply update
their keys; no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import silence
from loadcurve.operators import upsert as up
from loadcurve.plans.ingestion import QUARANTINE_SCHEMA, READINGS_SCHEMA
from loadcurve.plans.storage import IncrementalTable, merge_step, new_attempt
from loadcurve.session import use_utc
from loadcurve.sources.readings import READING_COLUMNS, ingest_readings, rejected_readings
from loadcurve.sources.tables import RAW_READINGS_SCHEMA

SNAPSHOT_EVERY = 16


FEED_FILES = "*.parquet"


def feed_stream(
    spark: SparkSession, feed_dir: str, pattern: str = FEED_FILES, files_per_trigger: int | None = None
) -> DataFrame:
    """The raw feed as a stream of Parquet files arriving in ``feed_dir``.

    ``pattern`` selects the feed by name when the folder holds other tables
    too; what it matches may be files or folders of part files.
    """
    use_utc(spark)
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{feed_dir.rstrip('/')}/{pattern}")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available file, micro-batch by micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_handler(store: IncrementalTable) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        attempt = new_attempt()
        store.write("readings", epoch, attempt, ingest_readings(batch).select(*READING_COLUMNS))
        store.write("quarantine", epoch, attempt, rejected_readings(batch))
        store.commit(epoch, attempt)
        batch.unpersist()

    return handle


def stream_ingest(spark: SparkSession, feed_dir: str, root: str, pattern: str = FEED_FILES, files_per_trigger: int | None = None) -> None:
    """Append typed readings and quarantined rows of every arriving file."""
    store = IncrementalTable(spark, f"{root}/stream_readings")
    run_to_end(feed_stream(spark, feed_dir, pattern, files_per_trigger), ingest_handler(store), f"{root}/_checkpoints/ingest")


def ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    store = IncrementalTable(spark, f"{root}/stream_readings")
    return store.read("readings", READINGS_SCHEMA), store.read("quarantine", QUARANTINE_SCHEMA)


def _merge_handler(
    store: IncrementalTable,
    build: Callable[[DataFrame], dict],
    merge: dict,
    schemas: dict,
    raw_input: bool = False,
):
    """A micro-batch handler writing ``build``'s partials as increment ``epoch``.

    ``build`` gets typed readings, or the batch as it comes when ``raw_input``.
    Only a batch that several tables are built from is kept in memory; for a
    single one that would cost as much as reading the files does.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if len(merge) > 1:
            batch.persist()
        parts = build(batch if raw_input else ingest_readings(batch))
        merge_step(store, epoch, parts, merge, schemas, SNAPSHOT_EVERY)
        if len(merge) > 1:
            batch.unpersist()

    return handle


def stream_upsert(spark: SparkSession, feed_dir: str, root: str, pattern: str = FEED_FILES, files_per_trigger: int | None = None) -> None:
    """Keep one current version per (meter, instant) as files arrive."""
    store = IncrementalTable(spark, f"{root}/stream_current")
    handler = _merge_handler(
        store,
        lambda rd: {"current": up.current_readings(rd)},
        {"current": up.merge_current},
        {"current": up.CURRENT_SCHEMA},
    )
    run_to_end(feed_stream(spark, feed_dir, pattern, files_per_trigger), handler, f"{root}/_checkpoints/upsert")


def current(spark: SparkSession, root: str) -> DataFrame:
    store = IncrementalTable(spark, f"{root}/stream_current")
    return up.merge_current(store.read("current", up.CURRENT_SCHEMA))


def stream_daily(spark: SparkSession, feed_dir: str, root: str, pattern: str = FEED_FILES, files_per_trigger: int | None = None) -> None:
    """Keep per-(meter, date) sums and counts; late rows update their day."""
    store = IncrementalTable(spark, f"{root}/stream_daily")
    handler = _merge_handler(
        store,
        lambda rd: {"daily": up.daily_partials(rd)},
        {"daily": lambda df: df.groupBy("meter_id", "date").agg(
            F.sum("sum_w").alias("sum_w"), F.sum("n_power").alias("n_power"), F.sum("n_readings").alias("n_readings")
        )},
        {"daily": up.DAILY_PARTIAL_SCHEMA},
        raw_input=True,
    )
    # Parsed within the stream, so that it reads only the columns that days need.
    parsed = ingest_readings(feed_stream(spark, feed_dir, pattern, files_per_trigger)).select("meter_id", "ts", "power_w")
    run_to_end(parsed, handler, f"{root}/_checkpoints/daily")


def daily(spark: SparkSession, root: str) -> DataFrame:
    store = IncrementalTable(spark, f"{root}/stream_daily")
    return up.merge_daily(store.read("daily", up.DAILY_PARTIAL_SCHEMA))


def _kpi_parts(batch: DataFrame) -> dict:
    meters = batch.filter(F.col("id").isNotNull()).select(F.col("id").alias("meter_id")).distinct()
    return {"kpis": up.kpi_partials(ingest_readings(batch)), "meters": meters}


def stream_kpis(spark: SparkSession, feed_dir: str, root: str, pattern: str = FEED_FILES, files_per_trigger: int | None = None) -> None:
    """Keep fleet counts and sums and the set of meter ids seen."""
    store = IncrementalTable(spark, f"{root}/stream_kpis")
    handler = _merge_handler(
        store,
        _kpi_parts,
        {
            "kpis": lambda df: df.agg(
                F.sum("n_readings").alias("n_readings"), F.sum("sum_w").alias("sum_w"), F.sum("n_power").alias("n_power")
            ),
            "meters": lambda df: df.distinct(),
        },
        {"kpis": up.KPI_PARTIAL_SCHEMA, "meters": up.METER_SET_SCHEMA},
        raw_input=True,
    )
    run_to_end(feed_stream(spark, feed_dir, pattern, files_per_trigger), handler, f"{root}/_checkpoints/kpis")


def kpis(spark: SparkSession, root: str) -> DataFrame:
    store = IncrementalTable(spark, f"{root}/stream_kpis")
    return up.merge_kpis(store.read("kpis", up.KPI_PARTIAL_SCHEMA), store.read("meters", up.METER_SET_SCHEMA))


def _silence_store(spark: SparkSession, root: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{root}/stream_silence")


def _alert_store(spark: SparkSession, root: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{root}/stream_silence_alerts")


def _silence_handler(spark: SparkSession, root: str, quiet_hours: int) -> Callable[[DataFrame, int], None]:
    def merge(spans: DataFrame) -> DataFrame:
        return silence.merge_spans(spans, quiet_hours)

    merge_batch = _merge_handler(
        _silence_store(spark, root),
        lambda rd: {"spans": silence.received_spans(rd, quiet_hours)},
        {"spans": merge},
        {"spans": silence.SPAN_SCHEMA},
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(batch, epoch)
        alerts, attempt = _alert_store(spark, root), new_attempt()
        alerts.write("open", epoch, attempt, silence_history(spark, root, quiet_hours).where("resumed_at is null"))
        alerts.commit(epoch, attempt)

    return handle


def stream_silence(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    pattern: str = FEED_FILES,
    files_per_trigger: int | None = None,
    quiet_hours: int = silence.QUIET_HOURS,
) -> None:
    """Watch for meters gone quiet; every micro-batch reports the silences that last at its end."""
    run_to_end(
        feed_stream(spark, feed_dir, pattern, files_per_trigger),
        _silence_handler(spark, root, quiet_hours),
        f"{root}/_checkpoints/silence",
    )


def silence_history(spark: SparkSession, root: str, quiet_hours: int = silence.QUIET_HOURS) -> DataFrame:
    """All silences so far, ended and lasting ones."""
    spans = _silence_store(spark, root).read("spans", silence.SPAN_SCHEMA)
    return silence.silences(silence.merge_spans(spans, quiet_hours).checkpoint(), quiet_hours)


def open_alerts(spark: SparkSession, root: str, epoch: int | None = None) -> DataFrame:
    """The silences that lasted at the end of micro-batch ``epoch``, by default the last one."""
    alerts = _alert_store(spark, root)
    return alerts.read_version("open", alerts.next_version() - 1 if epoch is None else epoch, silence.SILENCE_SCHEMA)
