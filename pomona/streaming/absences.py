"""Alerts for regular gatherers who stop picking, kept up to date as harvest files arrive.

The stream's state holds each gatherer's picking days, so late rows count on
their own day. Whenever a gatherer has new days, all of their absences are made
anew and replace the earlier ones. An absence that has only just begun is
stored, too. It turns into an alert once a week has passed on the farm's
clock, the latest picking day of anyone, so others' rows alone bring it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pomona.streaming.harvest_stream import current_totals, start_running_totals

#: A gatherer is regular with this many picking days in so many days, and absent after so many days without one.
REGULAR_DAYS, SPAN, ABSENT = 5, 14, 7


def picking_days(harvest_stream: DataFrame) -> DataFrame:
    """``(gatherer, days)``: the days on which each gatherer has picked so far."""
    days = harvest_stream.select("gatherer", F.to_date("date").alias("day")).where("gatherer IS NOT NULL AND day IS NOT NULL")
    return days.groupBy("gatherer").agg(F.collect_set("day").alias("days"))


def breaks(picked: DataFrame) -> DataFrame:
    """``(gatherer, last_day, back_on, regular)``: picking days before a week off or more, and each gatherer's latest day.

    ``back_on`` is NULL for the latest day.
    """
    # A gatherer's days are compared within their row: each with the next one, and with the one that makes it regular.
    days = F.sort_array("days")
    before = F.array_repeat(F.lit(None).cast("date"), REGULAR_DAYS - 1)
    lists = picked.select("gatherer", days.alias("last_day"), F.slice(days, F.lit(2), F.size(days)).alias("back_on"), F.concat(before, days).alias("since"))
    rows = lists.select("gatherer", F.inline(F.arrays_zip("last_day", "back_on", "since"))).where("last_day IS NOT NULL")
    rows = rows.select("gatherer", "last_day", "back_on", F.coalesce(F.date_diff("last_day", "since") < SPAN, F.lit(False)).alias("regular"))
    return rows.where(F.col("back_on").isNull() | (F.col("regular") & (F.date_diff("back_on", "last_day") > ABSENT)))


def start_absence_alerts(harvest_stream: DataFrame, sink_path: str, checkpoint_path: str, **options) -> StreamingQuery:
    """Start keeping absences in ``sink_path``; ``options`` as for :func:`~pomona.streaming.harvest_stream.start_running_totals`."""
    return start_running_totals(picking_days(harvest_stream), ["gatherer"], sink_path, checkpoint_path, finish=breaks, **options)


def current_absences(spark: SparkSession, sink_path: str) -> DataFrame:
    """``(gatherer, last_day, back_on)``: one row for each absence of a regular gatherer.

    ``last_day`` is the last picking day before it, and ``back_on`` the next
    one, NULL while the gatherer is still absent.
    """
    found = current_totals(spark, sink_path)
    today = found.agg(F.max("last_day")).first()[0]
    over = F.col("back_on").isNotNull() | (F.date_diff(F.lit(today).cast("date"), "last_day") >= ABSENT)
    return found.where(F.col("regular") & over).select("gatherer", "last_day", "back_on")
