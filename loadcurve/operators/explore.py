"""Fleet exploration: headline figures, weekly profiles, heatmap, histogram,
raw preview and meter listings.

Every aggregate is a hash aggregate with a map-side partial step, so no
task ever holds all readings of one meter or one week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.hashing import uniform
from loadcurve.functions.ranking import rank_rows
from loadcurve.functions.timeparts import calendar_columns
from loadcurve.sources.readings import parsed_feed

# Hours a reading stands for, and the default size of the work sample.
STEP_HOURS = 0.5
WORK_SAMPLE_SIZE = 50
WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
# Above this many rows a top-k sort is replaced by distributed ranking.
TOP_K_LIMIT = 100_000
# Largest meter list that is broadcast by its proven row count.
BROADCAST_ROWS = 1_000_000


def _power():
    return F.col("power_w")


def fleet_kpis(raw: DataFrame, work_sample: int = WORK_SAMPLE_SIZE) -> DataFrame:
    """One row: meters (raw distinct ids), readings, mean power, kWh, sample size.

    Meters are counted on the raw feed, so meters whose every row is rejected
    still count; readings are the rows ingestion keeps, null power included.
    Everything comes from a single scan.
    """
    parsed = parsed_feed(raw)
    kept = F.col("reason").isNull()
    kept_power = F.when(kept, _power())
    agg = parsed.agg(
        F.countDistinct("id").alias("n_meters"),
        F.count(F.when(kept, F.lit(1))).alias("n_readings"),
        F.avg(kept_power).alias("avg_power"),
        F.sum(kept_power).alias("_sum_w"),
    )
    return agg.select(
        F.col("n_meters").cast("long"),
        F.col("n_readings").cast("long"),
        F.col("avg_power"),
        (F.coalesce(F.col("_sum_w"), F.lit(0.0)) * STEP_HOURS / 1000).alias("total_kwh"),
        F.least(F.col("n_meters"), F.lit(work_sample)).cast("long").alias("n_work"),
    )


def fleet_weekly_profile(readings: DataFrame) -> DataFrame:
    """Mean power and reading count per fiscal week, years pooled."""
    return (
        readings.groupBy("fiscal_week")
        .agg(F.avg(_power()).alias("avg_power"), F.count(F.lit(1)).alias("n_readings"))
        .orderBy("fiscal_week")
    )


def select_meter(readings: DataFrame, meter_id: str) -> DataFrame:
    """One meter's rows, its id compared as exact text (pushed to the scan)."""
    return readings.filter(F.col("meter_id") == F.lit(meter_id))


def meter_weekly_profile(readings: DataFrame, meter_id: str | None = None) -> DataFrame:
    """Each meter's mean power per fiscal week; optionally one meter only."""
    if meter_id is not None:
        readings = select_meter(readings, meter_id)
    return readings.groupBy("meter_id", "fiscal_week").agg(
        F.avg(_power()).alias("avg_power"), F.count(F.lit(1)).alias("n_readings")
    )


def load_heatmap(readings: DataFrame) -> DataFrame:
    """Mean power by UTC hour and weekday as a full 24 x 7 grid; empty cells null."""
    spark = readings.sparkSession
    cells = readings.groupBy("hour").pivot("dow", list(range(7))).agg(F.avg(_power()))
    cells = cells.select(
        "hour", *[F.col(str(d)).alias(name) for d, name in enumerate(WEEKDAY_COLUMNS)]
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(cells), "hour", "left").orderBy("hour")


def histogram(
    df: DataFrame, value: str, bins: int, by: tuple[str, ...] = (), bounds: tuple | None = None
) -> DataFrame:
    """Exactly ``bins`` equal-width bins between each group's min and max.

    A value v is in bin b when lo + (b-1)w <= v < lo + bw, the last bin also
    taking the maximum; with lo = hi every value is in bin 1. The bin index
    from division is corrected against those edges so that float rounding
    never puts a value outside its own bin's bounds.
    ``bounds`` may pass the fleet-wide (min, max) when already known.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    vals = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    stats = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    if by:
        stats = stats.filter(F.col("_lo").isNotNull())
        joined = vals.join(stats, list(by))
    else:
        # The fleet-wide bounds are two numbers: read them and use literals.
        lo_hi = {"_lo": bounds[0], "_hi": bounds[1]} if bounds is not None else stats.first()
        if lo_hi is None or lo_hi["_lo"] is None:
            return df.sparkSession.createDataFrame([], HISTOGRAM_SCHEMA)
        stats = stats.select(F.lit(lo_hi["_lo"]).alias("_lo"), F.lit(lo_hi["_hi"]).alias("_hi"))
        joined = vals.select("_v", F.lit(lo_hi["_lo"]).alias("_lo"), F.lit(lo_hi["_hi"]).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    joined = joined.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    lo, w = F.col("_lo"), F.col("_w")

    def lower_of(b):
        return lo + (b - 1).cast("double") * w

    raw_bin = F.floor((F.col("_v") - lo) / w).cast("int") + 1
    guess = F.when(w <= 0, F.lit(1)).otherwise(
        F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    )
    fixed = (
        F.when((w > 0) & (guess > 1) & (F.col("_v") < lower_of(guess)), guess - 1)
        .when((w > 0) & (guess < bins) & (F.col("_v") >= lower_of(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = joined.groupBy(*by, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int"),
        (lo + (F.col("bin") - 1).cast("double") * w).alias("lower"),
        (lo + F.col("bin").cast("double") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out


def power_histogram(readings: DataFrame, bins: int = 80, bounds: tuple | None = None) -> DataFrame:
    """Counts of non-null power in ``bins`` equal-width bins over [min, max]."""
    return histogram(readings, "power_w", bins, bounds=bounds).orderBy("bin")


# Grouping sets of the one-pass fleet overview, over these key columns.
OVERVIEW_KEYS = ("meter_id", "fiscal_week", "hour", "dow", "id")
OVERVIEW_SETS = {
    "meter_week": ("meter_id", "fiscal_week"),
    "week": ("fiscal_week",),
    "hour_dow": ("hour", "dow"),
    "raw_meter": ("id",),
    "fleet": (),
}


def _set_id(keys: tuple) -> int:
    n = len(OVERVIEW_KEYS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(OVERVIEW_KEYS) if c not in keys)


def fleet_overview(raw: DataFrame) -> DataFrame:
    """Every exploration aggregate from one scan of the raw feed.

    One grouping-sets aggregate yields per-meter weekly, fleet weekly and
    hour-by-weekday means and counts of kept readings, one row per raw meter
    id (rejected rows included), and the fleet totals with the power range.
    ``part`` names the grouping set of each row. The result has about one
    row per meter and week, so it is small next to the readings.
    """
    parsed = calendar_columns(parsed_feed(raw))
    kept = F.col("reason").isNull()
    power = F.when(kept, _power())
    agg = parsed.groupingSets([list(v) for v in OVERVIEW_SETS.values()], *OVERVIEW_KEYS).agg(
        F.avg(power).alias("avg_power"),
        F.count(F.when(kept, F.lit(1))).alias("n_readings"),
        F.sum(power).alias("sum_w"),
        F.min(power).alias("lo"),
        F.max(power).alias("hi"),
        F.grouping_id().alias("_gid"),
    )
    part = F.lit(None).cast("string")
    for name, keys in OVERVIEW_SETS.items():
        part = F.when(F.col("_gid") == _set_id(keys), F.lit(name)).otherwise(part)
    return agg.withColumn("part", part).drop("_gid")


def overview_tables(overview: DataFrame, work_sample: int = WORK_SAMPLE_SIZE) -> dict:
    """Split a fleet overview into the exploration tables it holds.

    Returns DataFrames for fleet_kpis, fleet_weekly_profile,
    meter_weekly_profile and load_heatmap, and the (min, max) power range.
    """
    def part(name):
        return overview.filter(F.col("part") == name)

    fleet = part("fleet").first()
    n_meters = part("raw_meter").filter(F.col("id").isNotNull()).count()
    spark = overview.sparkSession
    kpis = spark.createDataFrame(
        [
            (
                n_meters,
                int(fleet["n_readings"]) if fleet else 0,
                fleet["avg_power"] if fleet else None,
                ((fleet["sum_w"] if fleet else None) or 0.0) * STEP_HOURS / 1000,
                min(n_meters, work_sample),
            )
        ],
        "n_meters long, n_readings long, avg_power double, total_kwh double, n_work long",
    )
    # A group made only of rejected rows (say, a null id with a readable
    # instant) has no readings and is not a row of any table.
    weekly = part("week").filter(F.col("n_readings") > 0).select(
        "fiscal_week", "avg_power", F.col("n_readings").cast("long")
    )
    per_meter = part("meter_week").filter(F.col("n_readings") > 0).select(
        "meter_id", "fiscal_week", "avg_power", F.col("n_readings").cast("long")
    )
    cells = part("hour_dow").filter(F.col("n_readings") > 0)
    grid = cells.groupBy("hour").pivot("dow", list(range(7))).agg(F.first("avg_power"))
    grid = grid.select("hour", *[F.col(str(d)).alias(n) for d, n in enumerate(WEEKDAY_COLUMNS)])
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    heatmap = hours.join(F.broadcast(grid), "hour", "left").orderBy("hour")
    return {
        "fleet_kpis": kpis,
        "fleet_weekly_profile": weekly,
        "meter_weekly_profile": per_meter,
        "load_heatmap": heatmap,
        "range": (fleet["lo"], fleet["hi"]) if fleet else (None, None),
    }


HISTOGRAM_SCHEMA = "bin int, lower double, upper double, n long"

PREVIEW_ORDER = ("batch_id", "id", "horodate", "received_at", "valeur")


def preview_rows(raw: DataFrame, skip: int = 0, n: int = 5) -> DataFrame:
    """Raw rows at positions skip+1 .. skip+n in file order, unchanged.

    File order is batch, then id, instant text, receipt time and value, all
    ascending with nulls first. The offset and limit run as a bounded top-k
    on every partition, so only skip + n rows per partition are kept.
    """
    if skip < 0 or n < 0:
        raise ValueError("skip and n must not be negative")
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    if skip + n > TOP_K_LIMIT:
        # A deep page: number every row by the distributed ranking instead of
        # keeping skip + n rows in every task. Rows equal in all columns are
        # interchangeable, so a per-row hash completes the order.
        keyed = raw.withColumn("_tie", F.xxhash64(*PREVIEW_ORDER))
        ranked = rank_rows(keyed, [*order, F.col("_tie")], name="position")
        page = ranked.filter(F.col("position").between(skip + 1, skip + n))
        return page.select("position", "id", "horodate", "valeur", "received_at", "batch_id")
    page = raw.orderBy(*order).offset(skip).limit(n)
    w = Window.orderBy(*order)
    return page.select(
        (F.row_number().over(w) + F.lit(skip)).cast("long").alias("position"),
        "id",
        "horodate",
        "valeur",
        "received_at",
        "batch_id",
    )


def list_meters(raw: DataFrame) -> DataFrame:
    """Distinct non-null raw ids in first-seen order, with raw row counts.

    ``seen_rank`` orders meters by their earliest receipt time, ties by id,
    without gaps; it is computed by distributed ranking, not a global window.
    """
    meters = (
        raw.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("meter_id"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("n_raw_rows"),
        )
    )
    ranked = rank_rows(meters, ["first_received_at", "meter_id"], name="seen_rank")
    return ranked.select("meter_id", "first_received_at", "seen_rank", "n_raw_rows")


def first_meters(readings: DataFrame, meters: DataFrame, n: int | None = 100) -> DataFrame:
    """Whole series of the meters with ``seen_rank`` <= n (all meters when n is None)."""
    chosen = meters.select("meter_id", "seen_rank")
    if n is not None:
        chosen = chosen.filter(F.col("seen_rank") <= n)
        if n <= BROADCAST_ROWS:
            chosen = F.broadcast(chosen)
    return readings.join(chosen, "meter_id").select(
        "meter_id", "ts", "power_w", "fiscal_week", "seen_rank"
    )


def sample_meters(
    raw: DataFrame, n: int = WORK_SAMPLE_SIZE, seed: int = 42
) -> DataFrame:
    """Exactly min(n, meters) distinct raw meters, uniform without replacement.

    Each meter gets a hash draw of (seed, meter); the n smallest draws win,
    so the sample does not depend on partitioning or row order.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    meters = raw.filter(F.col("id").isNotNull()).select(F.col("id").alias("meter_id")).distinct()
    keyed = meters.withColumn("_u", uniform(seed, "work-sample", "meter_id"))
    if n <= TOP_K_LIMIT:
        return keyed.orderBy("_u", "meter_id").limit(n).select("meter_id")
    ranked = rank_rows(keyed, ["_u", "meter_id"], name="_r")
    return ranked.filter(F.col("_r") <= n).select("meter_id")


def restrict_to_meters(readings: DataFrame, meters: DataFrame, size_bound: int | None = None) -> DataFrame:
    """Readings of the given meters only (a semi-join keeping whole series).

    ``size_bound`` is a proven upper bound on the meter list's rows; when it
    is small the list is broadcast, otherwise Spark picks the join.
    """
    keys = meters.select("meter_id")
    if size_bound is not None and size_bound <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return readings.join(keys, "meter_id", "left_semi")
