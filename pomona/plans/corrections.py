"""Stored monthly totals that later corrections bring up to date.

A month's totals need not be made afresh when some of its harvest rows turn
out wrong. The store keeps exact sums and row counts for each (month,
gatherer). Withdrawn rows are subtracted and new ones added, and only the
months they touch are written again.

Every delivery of corrections is one step: a folder under the store's root
with the months it changed, in full. Readers take each month from its newest
finished step, so a stopped delivery leaves the totals as they were, and can
be repeated. A delivery that is already in the store changes nothing. One job
may write to a store at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.scalars import bucket_month_text, month_bucket, round_total
from pomona.operators.join import harvest_with_prices
from pomona.plans.reports import GATHERER_BY_MONTH, VOLUME_BY_MONTH
from pomona.session import new_work_folder
from pomona.sources.folders import subfolders

_SUMS = {"rows": "long", "weighed": "long", "volume": "decimal(38,6)", "earning": "long", "revenue": "decimal(38,12)"}
_SCHEMA = ", ".join(["gatherer string", *(f"{c} {t}" for c, t in _SUMS.items()), "month string"])


def _summed(parts: DataFrame) -> DataFrame:
    """Add up partial sums of the same month and gatherer."""
    return parts.groupBy("month", "gatherer").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in _SUMS.items()])


def _sums(harvest: DataFrame, prices: DataFrame, sign: int = 1) -> DataFrame:
    """Row counts and exact sums for each (month, gatherer), negative to take rows away."""
    lines = harvest_with_prices(harvest, prices)
    date_type = lines.schema["date"].dataType
    sums = lines.groupBy(month_bucket("date", date_type).alias("bucket"), "gatherer").agg(
        F.count_if("first").alias("rows"),
        F.count("amount").alias("weighed"),
        F.sum("amount").alias("volume"),
        F.count("revenue").alias("earning"),
        F.sum("revenue").alias("revenue"),
    )
    return sums.select(bucket_month_text("bucket", date_type).alias("month"), "gatherer", *[(F.col(c) * sign).cast(t).alias(c) for c, t in _SUMS.items()])


def _steps(spark: SparkSession, root: str) -> list[str]:
    """Folders of finished steps, oldest first."""
    return [name for name in subfolders(spark, root, complete=True) if name.startswith("step=")]


def _month_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each stored month in its newest step."""
    return {month: f"{root}/{step}/{month}" for step in _steps(spark, root) for month in subfolders(spark, f"{root}/{step}")}


def _read(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).option("basePath", root).parquet(*paths).select("month", "gatherer", *_SUMS)


def _write_step(sums: DataFrame, root: str, delivery: str, steps: list[str]) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", delivery):
        raise ValueError(f"a delivery is named by letters, digits, _ and -, not {delivery!r}")
    folder = f"{root}/step={len(steps):06}.{delivery}.{uuid.uuid4().hex}"
    # Rows of a month go to one task, or to several if they are many.
    sums.hint("rebalance", "month").write.partitionBy("month").parquet(folder)


def store_totals(harvest: DataFrame, prices: DataFrame, root: str, delivery: str = "first") -> None:
    """Start a store of monthly totals under ``root``, which may not hold one yet."""
    root = root.rstrip("/")
    if _steps(harvest.sparkSession, root):
        raise ValueError(f"{root} already holds totals")
    _write_step(_sums(harvest, prices), root, delivery, [])


def apply_corrections(withdrawn: DataFrame, added: DataFrame, prices: DataFrame, root: str, delivery: str) -> list[str]:
    """Take ``withdrawn`` harvest rows out of the stored totals and put ``added`` ones in.

    A changed row is withdrawn as it was and added as it is now. ``prices`` are
    those the totals were made with. Returns the changed months' folders: none if the store
    has had this ``delivery`` before. Withdrawing more rows of a gatherer and
    month than were counted is an error, and leaves the totals as they were.
    """
    spark, root = withdrawn.sparkSession, root.rstrip("/")
    steps = _steps(spark, root)
    if not steps:
        raise ValueError(f"{root} holds no totals to correct")
    if delivery in {step.split(".")[1] for step in steps}:
        return []
    changes = new_work_folder(spark, "corrections")
    _summed(_sums(added, prices).unionByName(_sums(withdrawn, prices, -1))).write.partitionBy("month").parquet(changes)
    changed, stored = subfolders(spark, changes), _month_paths(spark, root)
    before = _read(spark, root, [stored[month] for month in changed if month in stored])
    after = _summed(before.unionByName(_read(spark, changes, [f"{changes}/{month}" for month in changed])))
    missing = F.raise_error(F.concat_ws(" ", F.lit("more rows withdrawn than counted for"), "gatherer", F.lit("in"), "month"))
    _write_step(after.withColumn("rows", F.when(F.col("rows") < 0, missing).otherwise(F.col("rows"))), root, delivery, steps)
    return changed


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weight and revenue of every gatherer and month, as the store has them now.

    A total of no values is NULL, and a gatherer without rows left in a month has no row.
    """
    root = root.rstrip("/")
    return _read(spark, root, list(_month_paths(spark, root).values())).where("rows > 0").select(
        "month",
        "gatherer",
        F.when(F.col("weighed") > 0, round_total("volume")).alias(VOLUME_BY_MONTH),
        F.when(F.col("earning") > 0, round_total("revenue")).alias(GATHERER_BY_MONTH),
    )
