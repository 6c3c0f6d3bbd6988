"""Meters that have gone quiet, from the instants at which their readings were received.

A meter's receipts are kept as spans: runs of receipts that follow each other
within the allowed time. Spans merge in any order and grouping, so late and
repeated rows change the result exactly as if they had come in time, and a
meter's state grows with its silences, not with its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUIET_HOURS = 48
SPAN_SCHEMA = "meter_id string, first_at timestamp, last_at timestamp"
SILENCE_SCHEMA = "meter_id string, last_received_at timestamp, alert_at timestamp, resumed_at timestamp"


def _allowed(hours: int):
    return F.expr(f"INTERVAL {int(hours)} HOURS")


def merge_spans(spans: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Join spans of a meter that overlap or are at most ``quiet_hours`` apart."""
    order = Window.partitionBy("meter_id").orderBy("first_at", "last_at")
    reached = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_at") > reached + _allowed(quiet_hours), F.lit(True))
    return (
        spans.distinct()
        .withColumn("_new", apart.cast("int"))
        .withColumn("_span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("meter_id", "_span")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .drop("_span")
    )


def received_spans(readings: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Spans of the receipts in ``readings``.

    Receipts of one hour are joined before the shuffle, so meters that send
    every few seconds bring no more rows than others.
    """
    hour = F.date_trunc("hour", F.col("received_at"))
    hours = readings.groupBy("meter_id", hour.alias("_hour")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    return merge_spans(hours.drop("_hour"), quiet_hours)


def silences(spans: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """One row per silence: the time between two spans, or after the last one of a meter.

    An open silence counts once a reading of another meter came in after its alert.
    """
    order = Window.partitionBy("meter_id").orderBy("first_at")
    found = spans.select(
        "meter_id",
        F.col("last_at").alias("last_received_at"),
        (F.col("last_at") + _allowed(quiet_hours)).alias("alert_at"),
        F.lead("first_at").over(order).alias("resumed_at"),
    )
    latest = spans.agg(F.max("last_at")).first()[0]
    return found.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") < F.lit(latest)))
