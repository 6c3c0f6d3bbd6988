"""Shared expressions: distributed ranking, hash draws, calendar fields."""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadcurve.functions import rank_rows, uniform
from loadcurve.functions.timeparts import calendar_columns
from loadcurve.session import ship_library


def test_rank_rows_matches_brute_force(spark):
    # One group holds most rows and the first order key has many ties.
    rows = [("hot" if i % 4 else f"g{i % 7}", i % 5, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, a int, key string").repartition(11)
    got = {
        (r.grp, r.key): r.rank
        for r in rank_rows(df, ["a", "key"], by=["grp"], partitions=9).collect()
    }
    want = {}
    for grp in {r[0] for r in rows}:
        members = sorted((a, key) for g, a, key in rows if g == grp)
        for i, (_, key) in enumerate(members, start=1):
            want[(grp, key)] = i
    assert got == want


def test_rank_rows_without_groups(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    ranks = sorted((r.v, r.rank) for r in rank_rows(df, ["v"], partitions=4).collect())
    assert ranks == [(v, v + 1) for v in range(1000)]


def test_uniform_is_stable_and_spread(spark):
    df = spark.range(20000).withColumn("k", F.col("id").cast("string"))
    a = df.withColumn("u", uniform(42, "x", "k"))
    b = df.repartition(7).withColumn("u", uniform(42, "x", "k"))
    joined = a.join(b.withColumnRenamed("u", "u2"), ["id", "k"])
    assert joined.filter(F.col("u") != F.col("u2")).count() == 0
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).collect()[0]
    assert 0 < stats[0] and stats[1] < 1 and stats[2] == pytest.approx(0.5, abs=0.01)
    other = df.withColumn("u", uniform(42, "y", "k")).withColumnRenamed("u", "v")
    corr = a.join(other, ["id", "k"]).agg(F.corr("u", "v")).collect()[0][0]
    assert abs(corr) < 0.03


def test_fiscal_calendar_edges(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2023, 11, 29, 12),), (dt.datetime(2024, 10, 31, 23, 30),)]
    out = calendar_columns(spark.createDataFrame(rows, "ts timestamp")).orderBy("ts").collect()
    assert [(r.fiscal_month, r.fiscal_week, r.dow) for r in out] == [(0, 4, 2), (2, 8, 0), (11, 48, 3)]


def test_top_n_hash_draws_pick_every_meter_equally_often(spark):
    from pyspark.sql import Window

    meters = spark.createDataFrame([(f"m{i:02d}",) for i in range(20)], "meter_id string")
    draws = meters.select(
        "meter_id", F.explode(F.sequence(F.lit(1), F.lit(400))).alias("seed")
    ).withColumn("u", uniform(F.col("seed").cast("long"), "work-sample", "meter_id"))
    top = draws.withColumn("r", F.row_number().over(Window.partitionBy("seed").orderBy("u", "meter_id")))
    counts = [r["count"] for r in top.filter("r <= 5").groupBy("meter_id").count().collect()]
    # Expected 100 picks per meter; a binomial spread of about 8.7.
    assert len(counts) == 20 and all(65 <= c <= 135 for c in counts)


def test_library_is_shipped_once_when_threads_ask_together():
    class Context:
        applicationId = "shipped-by-threads"
        files = []

        def addPyFile(self, path):
            self.files.append(path)
            time.sleep(0.05)

    session = SimpleNamespace(sparkContext=Context())
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda _: ship_library(session), range(6)))
    assert len(Context.files) == 1
