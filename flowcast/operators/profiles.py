"""Load profiles: random-walk knots, Catmull-Rom resampling and normalisation to shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions import hashed_uniform
from flowcast.operators.joins import stored_side

# Where the walk starts and ends, as a fraction of the range above y_min.
END_LEVEL = 0.3
# Largest step of the walk, in ranges, spread over the knot intervals.
STEP_SCALE = 6.0


def seconds(value: Column, unit: Column) -> Column:
    """A duration with unit ``H`` (hours) or ``m`` (minutes) in seconds; any other unit is seconds."""
    return F.when(unit == "H", value * 3600.0).when(unit == "m", value * 60.0).otherwise(value)


def random_walk_knots(specs: DataFrame, seed: int = 0) -> DataFrame:
    """Evenly spaced knots on a bounded random walk with equal ends, one curve per spec row.

    The clamp applies step by step, so the walk is a fold over the draws
    (``aggregate`` with an array accumulator), not a running sum.
    """
    n = F.greatest(F.col("points"), F.lit(2))
    r = F.col("y_max") - F.col("y_min")
    base = specs.select(
        "profile_id",
        seconds(F.col("duration"), F.col("unit")).alias("d"),
        n.alias("n"),
        F.col("y_min"),
        F.col("y_max"),
        (F.col("y_min") + F.lit(END_LEVEL) * r).alias("y_end"),
        (F.lit(STEP_SCALE) * r / (n - 1)).alias("step"),
    )
    inner = F.when(F.col("n") > 2, F.sequence(F.lit(1), F.col("n") - 2)).otherwise(F.array().cast("array<int>"))
    draws = F.transform(inner, lambda i: hashed_uniform(seed, "walk", F.col("profile_id"), i) * 2.0 - 1.0)

    def walk(acc, d):
        prev = F.element_at(acc, -1)
        nxt = F.least(F.greatest(prev + d * F.col("step"), F.col("y_min")), F.col("y_max"))
        return F.concat(acc, F.array(nxt))

    ys = F.aggregate(draws, F.array(F.col("y_end")), walk)
    curve = base.select(
        "profile_id", "d", "n", F.concat(ys, F.array(F.col("y_end"))).alias("ys")
    )
    return curve.select(
        "profile_id", "d", "n", F.posexplode("ys").alias("knot_index", "y")
    ).select(
        "profile_id",
        F.col("knot_index").cast("int"),
        (F.col("knot_index") * F.col("d") / (F.col("n") - 1)).alias("x"),
        "y",
    )


def _segments(knots: DataFrame) -> DataFrame:
    """Each knot with its neighbours in knot order: the segment (x1, x2] and y0..y3.

    ``x_before`` and ``x_after`` are its neighbours by ``x``, which may differ if a curve turns back.
    """
    w = Window.partitionBy("profile_id").orderBy("knot_index")
    by_x = Window.partitionBy("profile_id").orderBy("x", "knot_index")
    return knots.select(
        "profile_id",
        "knot_index",
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
        F.coalesce(F.lag("y").over(w), F.col("y")).alias("y0"),
        F.lead("x").over(w).alias("x2"),
        F.lead("y").over(w).alias("y2"),
        F.coalesce(F.lead("y", 2).over(w), F.lead("y").over(w)).alias("y3"),
        F.count("*").over(Window.partitionBy("profile_id")).alias("n_knots"),
        F.first("y").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("y_first"),
        F.first("x").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("x_first"),
        F.last("y").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("y_last"),
        F.last("x").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("x_last"),
        F.lag("x").over(by_x).alias("x_before"),
        F.lead("x").over(by_x).alias("x_after"),
    )


def _hermite(u: Column, y0: Column, y1: Column, y2: Column, y3: Column) -> Column:
    m1 = (y2 - y0) / 2.0
    m2 = (y3 - y1) / 2.0
    u2, u3 = u * u, u * u * u
    return (2 * u3 - 3 * u2 + 1) * y1 + (u3 - 2 * u2 + u) * m1 + (3 * u2 - 2 * u3) * y2 + (u3 - u2) * m2


def resample_spline(knots: DataFrame, interval: float | DataFrame = 1.0) -> DataFrame:
    """Sample each curve at ``0, I, 2I, ...`` up to and including its last knot's ``x``.

    ``interval`` is one number for all curves or a ``(profile_id, interval)``
    table. Each knot gives the grid times after it, up to the next knot, and the
    first one also those before it. So the grid, which is much larger than the
    knots, is never shuffled, joined or broadcast.
    """
    knots = knots.where(F.col("profile_id").isNotNull()).dropDuplicates(["profile_id", "knot_index"])
    seg = _segments(knots).withColumn("d", F.col("x_last"))
    if isinstance(interval, DataFrame):
        seg = seg.join(interval.select("profile_id", F.col("interval").cast("double")), "profile_id")
    else:
        seg = seg.withColumn("interval", F.lit(float(interval)))
    # A quotient a rounding error short of a whole number still reaches the last grid point.
    steps = F.when(
        (F.col("n_knots") >= 2) & (F.col("d") >= 0) & (F.col("interval") > 0),
        F.floor(F.col("d") / F.col("interval") + 1e-9),
    ).otherwise(F.lit(0))
    seg = seg.withColumn("steps", steps.cast("long"))

    def near(x: str, extra: int) -> Column:
        return F.when(F.col("steps") > 0, F.floor(F.col(x) / F.col("interval")) + extra).cast("long")

    # One more step at either side, as quotients are rounded; the exact comparison follows.
    first = F.when(F.col("x_before").isNull(), F.lit(0)).otherwise(F.greatest(near("x1", -1), F.lit(0)))
    last = F.least(near("x_after", 1), F.col("steps"))
    joined = (
        seg.withColumn("first", first.cast("long"))
        .withColumn("last", last)
        .where("first <= last")
        .select("*", F.explode(F.sequence("first", "last")).alias("i"))
        .withColumn("t", F.col("i") * F.col("interval"))
        .where("(x_before is null or x1 < t) and (x_after is null or t <= x_after)")
    )
    t = F.col("t")
    u = (t - F.col("x1")) / (F.col("x2") - F.col("x1"))
    value = (
        F.when(F.col("n_knots") < 2, F.lit(0.0))
        .when(t <= F.col("x_first"), F.col("y_first"))
        .when(F.col("x2").isNull() | (t > F.col("d")), F.col("y_last"))
        .when(F.col("x2") == F.col("x1"), F.col("y1"))
        .otherwise(_hermite(u, F.col("y0"), F.col("y1"), F.col("y2"), F.col("y3")))
    )
    return joined.select("profile_id", "t", value.alias("value"))


def normalize_profile(samples: DataFrame, y_min: float | str = 0.0, y_max: float | str = 100.0) -> DataFrame:
    """Clamp to [y_min, y_max], then at 0, and divide by the profile total (all zeros when it is 0).

    ``y_min``/``y_max`` are numbers or column names (per-profile bounds).
    """
    lo = F.col(y_min) if isinstance(y_min, str) else F.lit(float(y_min))
    hi = F.col(y_max) if isinstance(y_max, str) else F.lit(float(y_max))
    v = F.greatest(F.least(F.greatest(F.col("value"), lo), hi), F.lit(0.0))
    clamped = samples.withColumn("_v", v)
    total = F.sum("_v").over(Window.partitionBy("profile_id"))
    weight = F.coalesce(F.try_divide(F.col("_v"), total), F.lit(0.0))
    return clamped.select("profile_id", "t", F.when(total == 0, F.lit(0.0)).otherwise(weight).alias("weight"))


def generate_profiles(specs: DataFrame, seed: int = 0) -> DataFrame:
    """Specs to normalised profiles: random-walk knots, spline at each spec's sample interval, shares."""
    knots = random_walk_knots(specs, seed)
    intervals = specs.select("profile_id", seconds(F.col("sample_interval"), F.col("interval_unit")).alias("interval"))
    sampled = resample_spline(knots, intervals)
    bounds = specs.select("profile_id", "y_min", "y_max")
    return normalize_profile(sampled.join(bounds, "profile_id"), "y_min", "y_max")


def captured_profiles(trimmed: DataFrame) -> DataFrame:
    """Each run's share of packets in every second, as a load profile that can be replayed.

    Silent seconds have weight 0. So has the closing second: profiles repeat with their largest
    time as the period, where the sample of time 0 takes over.
    """
    counts = stored_side(trimmed.groupBy("run_id", F.floor("t").alias("second")).agg(F.count("*").alias("n")))
    runs = counts.groupBy("run_id").agg(F.max("second").alias("last"), F.sum("n").alias("total"))
    grid = runs.select("run_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") + 1)).alias("second"))
    return grid.join(counts, ["run_id", "second"], "left").select(
        F.col("run_id").alias("profile_id"),
        F.col("second").cast("double").alias("t"),
        (F.coalesce("n", F.lit(0)) / F.col("total")).alias("weight"),
    )
