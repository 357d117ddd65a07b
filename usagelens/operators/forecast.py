"""Forecast of each feature's events per hour, from its level and the week's usual course."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import lower_trim

#: Days of history that set a feature's level.
LEVEL_DAYS = 28
#: Events of an hour of the week that weigh as much as the course of an average day.
DAILY_WEIGHT = 200.0


def hourly_events(events: DataFrame) -> DataFrame:
    """Events per feature and hour; copies of an event count once."""
    once = events.where("feature is not null and timestamp is not null").dropDuplicates(["event_id"])
    return once.groupBy(lower_trim(F.col("feature")).alias("feature"), F.date_trunc("hour", "timestamp").alias("window_start")).agg(F.count(F.lit(1)).alias("events"))


def _hour_of_week(time: Column) -> Column:
    return F.weekday(time) * 24 + F.hour(time)


def weekly_course(hourly: DataFrame) -> DataFrame:
    """Each of the 168 hours of a week with its share of all events, times 168.

    All features are taken together.  With little data an hour follows the average day.
    """
    slots = hourly.sparkSession.range(168).select(F.col("id").cast("int").alias("slot"))
    counts = hourly.groupBy(_hour_of_week(F.col("window_start")).alias("slot")).agg(F.sum("events").alias("n"))
    filled = slots.join(counts, "slot", "left").fillna(0, ["n"])
    whole, same_hour = Window.partitionBy(), Window.partitionBy(F.col("slot") % 24)  # over 168 rows
    daily = (F.sum("n").over(same_hour) + 1) / (F.sum("n").over(whole) + 24) / 7
    smooth = filled.withColumn("share", (F.col("n") + DAILY_WEIGHT * daily * 168) / (F.sum("n").over(whole) + DAILY_WEIGHT * 168))
    return smooth.select("slot", (F.col("share") * 168).alias("factor"))


def forecast_usage(events: DataFrame, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Expected events per feature and hour for the days from ``as_of`` on.

    Only events that happened and arrived before ``as_of`` count.  A feature's mean per hour over
    the last four weeks is spread over the hours as all usage is.  Features without events in
    these weeks get no forecast.
    """
    known = (F.col("received_at") < F.lit(as_of)) & (F.col("timestamp") < F.lit(as_of))
    hourly = hourly_events(events.where(known))
    recent = hourly.where(F.col("window_start") >= F.lit(as_of - dt.timedelta(days=LEVEL_DAYS)))
    level = recent.groupBy("feature").agg((F.sum("events") / (LEVEL_DAYS * 24)).alias("level"))
    hours = F.transform(F.sequence(F.lit(0), F.lit(days * 24 - 1)), lambda n: F.timestamp_seconds(F.unix_timestamp(F.lit(as_of)) + n * 3600))
    ahead = level.select("feature", "level", F.explode(hours).alias("window_start")).withColumn("slot", _hour_of_week(F.col("window_start")))
    course = F.broadcast(weekly_course(hourly))  # 168 rows
    return ahead.join(course, "slot").select("feature", "window_start", (F.col("level") * F.col("factor")).alias("predicted_events"))


def forecast_error(forecast: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Squared error against later events, of the forecast and of two simple ones from the same history.

    ``last_week`` repeats the last seven days hour by hour; ``mean`` is the feature's mean per hour.
    """
    known = (F.col("received_at") < F.lit(as_of)) & (F.col("timestamp") < F.lit(as_of))
    hourly = hourly_events(events.where(known))
    mean = hourly.where(F.col("window_start") >= F.lit(as_of - dt.timedelta(days=LEVEL_DAYS))).groupBy("feature").agg((F.sum("events") / (LEVEL_DAYS * 24)).alias("mean"))
    week = hourly.where(F.col("window_start") >= F.lit(as_of - dt.timedelta(days=7))).select("feature", _hour_of_week(F.col("window_start")).alias("slot"), F.col("events").alias("last_week"))
    later = hourly_events(events.where(F.col("timestamp") >= F.lit(as_of))).withColumnRenamed("events", "actual")
    judged = forecast.withColumn("slot", _hour_of_week(F.col("window_start"))).join(later, ["feature", "window_start"], "left").join(mean, "feature").join(week, ["feature", "slot"], "left")
    judged = judged.fillna(0, ["actual", "last_week"])

    def error(column: str) -> Column:
        return F.sum((F.col(column) - F.col("actual")) ** 2)

    return judged.agg(F.sum("actual").alias("actual_events"), error("predicted_events").alias("forecast"), error("last_week").alias("last_week"), error("mean").alias("mean"))
