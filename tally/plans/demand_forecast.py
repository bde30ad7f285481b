"""Forecast of each product's units for the current week, by exponential smoothing of its past weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import utc_day
from tally.workspace import checkpoint_dir

WEIGHTS = [n / 10 for n in range(1, 10)]
SAME = 1e-9


def demand_forecast(lines: DataFrame) -> DataFrame:
    """One row per product sold before the latest week: product, week, weeks, forecast, usual_error.

    ``week`` is the Monday of the latest week (UTC, by the closing of the file) with any line; its own
    lines are left out. A product's series runs from its first week to the one before ``week``, weeks
    without lines counting 0. The level starts at the first week's units and moves by a weight times the
    error of each later week; the last level is the forecast. Of the weights 0.1 to 0.9 each product takes the one
    with the least squared errors (the smallest of those within a billionth), and ``usual_error`` is the root of
    their mean, NULL for a series of one week. Returns subtract; lines without a numeric quantity don't count.

    Lines are summed per product and week where they are read. A product's series is one array of
    as many numbers as there are weeks, smoothed by built-in functions.
    """
    checkpoint_dir(lines.sparkSession)
    # Weeks are numbered from Monday, 29 December 1969.
    week = F.floor((F.unix_date(utc_day("closed_at")) + 3) / 7).cast("int")
    weekly = (lines.where("sold IS NOT NULL").groupBy("product", week.alias("week"))
                   .agg(F.sum("sold").cast("double").alias("units")).checkpoint())
    latest = F.lit(weekly.agg(F.max("week")).first()[0]).cast("int")
    series = (weekly.where(F.col("week") < latest).groupBy("product")
                    .agg(F.min("week").alias("_first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("_units"))
                    .withColumn("_series", F.transform(F.sequence("_first", latest - 1), lambda w: F.coalesce(F.try_element_at("_units", w), F.lit(0.0)))))
    tried = series.withColumn("_tried", F.array(*[_smoothed("_series", weight) for weight in WEIGHTS]))
    least = F.array_min(F.transform("_tried", lambda t: t["errors"]))
    best = tried.withColumn("_least", least).withColumn(
        "_best", F.element_at(F.filter("_tried", lambda t: t["errors"] <= F.col("_least") * (1 + SAME)), 1))
    weeks = F.size("_series")
    return best.select("product", F.date_from_unix_date(latest * 7 - 3).alias("week"), weeks.alias("weeks"), F.col("_best.level").alias("forecast"),
                       F.when(weeks > 1, F.sqrt(F.col("_best.errors") / (weeks - 1))).alias("usual_error"))


def _smoothed(series: str, weight: float):
    """Last level of the series under ``weight``, and the sum of its squared errors."""
    start = F.struct(F.element_at(series, 1).alias("level"), F.lit(0.0).alias("errors"))

    def step(state, units):
        error = units - state["level"]
        return F.struct((state["level"] + weight * error).alias("level"), (state["errors"] + error * error).alias("errors"))
    return F.aggregate(F.slice(series, 2, F.size(series)), start, step)
