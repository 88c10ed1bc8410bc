"""The eight harvest reports and the six totals they are built from.

Totals (weights from all harvests, priced or not; revenue from priced
harvests only):

* ``gatherer_volume_by_month``: weight per (month, gatherer)
* ``gatherer_volume_by_fruit``: weight per (gatherer, fruit)
* ``fruit_revenue_by_month``: revenue per (month, fruit)
* ``fruit_revenue_overall``: revenue per fruit
* ``gatherer_revenue_by_month``: revenue per (month, gatherer)
* ``gatherer_revenue_overall``: revenue per gatherer

Reports (one winner per group, or one overall; ties go to the name first in
code-point order, NULL last):

1. ``best_gatherer_per_month``: most weight each month, in month order
2. ``gatherer_speciality``: each gatherer's most-picked fruit
3. ``best_earning_fruit_by_month`` / 4. ``best_earning_fruit_overall``
5. ``least_earning_fruit_by_month`` / 6. ``least_earning_fruit_overall``
   (the lowest total wins; a NULL total counts as lowest)
7. ``best_revenue_gatherer_per_month`` (in month order) /
   8. ``best_revenue_gatherer_overall``

A :class:`HarvestReports` computes them either straight from the harvest and
price inputs or from a pre-aggregated :func:`harvest_summary`, which lets a
batch scan and join the harvest once for all eight reports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.scalars import bucket_month_text, month_bucket
from pomona.operators.join import harvest_with_prices, priced_lines
from pomona.operators.ranking import (
    bottom_overall,
    bottom_per_group,
    sort_by_month,
    top_overall,
    top_per_group,
)
from pomona.operators.totals import grouped_total
from pomona.sources.records import harvest_records, price_records
from pomona.sources.tables import load_harvest, load_prices

# Output column of each total.
VOLUME_BY_MONTH = "total_volume_collected_by_gatherer"
VOLUME_BY_FRUIT = "total_volume_collected"
FRUIT_BY_MONTH = "revenue_of_fruit_for_month"
FRUIT_OVERALL = "overall_revenue_of_fruit"
GATHERER_BY_MONTH = "revenue_by_gatherer_for_month"
GATHERER_OVERALL = "overall_revenue_by_gatherer"

# The eight reports, in the order a batch writes them.
REPORT_NAMES = (
    "best_gatherer_per_month",
    "gatherer_speciality",
    "best_earning_fruit_by_month",
    "best_earning_fruit_overall",
    "least_earning_fruit_by_month",
    "least_earning_fruit_overall",
    "best_revenue_gatherer_per_month",
    "best_revenue_gatherer_overall",
)
# Those sorted by month.
ORDERED_REPORTS = ("best_gatherer_per_month", "best_revenue_gatherer_per_month")


# Key pairs that a summary totals, each with Spark's grouping id over (month, gatherer, fruit).
# Every total's keys lie in one of them.
SUMMARY_KEYS = {("month", "gatherer"): 0b001, ("month", "fruit"): 0b010, ("gatherer", "fruit"): 0b100}


def summary_pair(keys: Iterable[str]) -> tuple[str, str]:
    """The key pair whose sums a total by ``keys`` is made from."""
    return next(pair for pair in SUMMARY_KEYS if set(keys) <= set(pair))


def harvest_summary(harvest: DataFrame, prices: DataFrame, pairs: Iterable[tuple[str, str]] = tuple(SUMMARY_KEYS)) -> DataFrame:
    """Unrounded weight and revenue by each pair of month, gatherer and fruit, or only by some ``pairs``.

    Columns: ``month, gatherer, fruit, grouping, volume, revenue, priced``.
    ``grouping`` tells which of :data:`SUMMARY_KEYS` a row belongs to (its
    third key is NULL) and ``priced`` whether it has any harvest paired with a
    price. Every total and report can be derived from it exactly, because
    exact sums can be summed again; rounding happens only on the final totals.
    Building it reads and joins the harvest once. It has far fewer rows than
    one by all three keys, which for casual pickers nears the harvest itself.

    With two pairs by gatherer, a gatherer's harvests are first brought
    together. Tasks over harvests as they come would see most of their many
    gatherers only once in a month or with a fruit, so each would hold, spill
    and send on more sums than it has rows. With one such pair there are never
    more sums than rows, and harvests are summed where they lie.
    """
    if sum("gatherer" in pair for pair in pairs) > 1:
        # Before the join, while rows are short. A gatherer with very many rows is dealt to several tasks.
        harvest = harvest.select("gatherer", "date", "fruit", "amount").hint("rebalance", "gatherer")
    lines = harvest_with_prices(harvest, prices)
    date_type = lines.schema["date"].dataType
    lines = lines.withColumn("month", month_bucket("date", date_type))
    return (
        lines.groupingSets([[F.col(k) for k in pair] for pair in pairs], "month", "gatherer", "fruit")
        .agg(
            F.grouping_id("month", "gatherer", "fruit").alias("grouping"),
            F.sum("amount").alias("volume"),
            F.sum("revenue").alias("revenue"),
            F.max("priced").alias("priced"),
        )
        .withColumn("month", bucket_month_text("month", date_type))
    )


class HarvestReports:
    """Totals and reports over one set of harvest and price data.

    ``volume_rows`` carry the weight column ``volume`` with ``date`` (or
    ``month``), ``gatherer`` and ``fruit``; ``revenue_rows`` builds, when a
    revenue total is first asked for, rows carrying the ``revenue`` column.
    Use :meth:`from_inputs` or :meth:`from_summary` rather than the
    constructor.
    """

    def __init__(
        self,
        volume_rows: DataFrame,
        volume: str,
        revenue_rows: Callable[[], DataFrame] | None = None,
        revenue: str = "revenue",
        summarised: bool = False,
    ):
        self._volume_rows = volume_rows
        self._volume = volume
        self._revenue_source = revenue_rows
        self._revenue = revenue
        self._summarised = summarised

    @classmethod
    def from_inputs(cls, harvest: DataFrame, prices: DataFrame) -> HarvestReports:
        """Reports straight from ``(gatherer, date, fruit, amount)`` and ``(fruit, date, price)``.

        Columns are picked by name and measures made exact ``decimal(18,6)``;
        inputs that already are (from :mod:`pomona.sources`) pass unchanged.
        """
        harvest, prices = harvest_records(harvest), price_records(prices)
        return cls(harvest, "amount", lambda: priced_lines(harvest, prices), "revenue")

    @classmethod
    def from_summary(cls, summary: DataFrame) -> HarvestReports:
        """Reports from a :func:`harvest_summary`."""
        return cls(summary, "volume", lambda: summary.where(F.col("priced")), "revenue", summarised=True)

    @cached_property
    def _revenue_rows(self) -> DataFrame:
        if self._revenue_source is None:
            raise ValueError("these reports were built without prices; revenue totals need them")
        return self._revenue_source()

    def _total(self, rows: DataFrame, keys: list[str], measure: str, name: str) -> DataFrame:
        if self._summarised:
            rows = rows.where(F.col("grouping") == SUMMARY_KEYS[summary_pair(keys)])
        return grouped_total(rows, keys, measure, name)

    # Totals.

    def gatherer_volume_by_month(self) -> DataFrame:
        return self._total(self._volume_rows, ["month", "gatherer"], self._volume, VOLUME_BY_MONTH)

    def gatherer_volume_by_fruit(self) -> DataFrame:
        return self._total(self._volume_rows, ["gatherer", "fruit"], self._volume, VOLUME_BY_FRUIT)

    def fruit_revenue_by_month(self) -> DataFrame:
        return self._total(self._revenue_rows, ["month", "fruit"], self._revenue, FRUIT_BY_MONTH)

    def fruit_revenue_overall(self) -> DataFrame:
        return self._total(self._revenue_rows, ["fruit"], self._revenue, FRUIT_OVERALL)

    def gatherer_revenue_by_month(self) -> DataFrame:
        return self._total(self._revenue_rows, ["month", "gatherer"], self._revenue, GATHERER_BY_MONTH)

    def gatherer_revenue_overall(self) -> DataFrame:
        return self._total(self._revenue_rows, ["gatherer"], self._revenue, GATHERER_OVERALL)

    # Reports.

    def best_gatherer_per_month(self) -> DataFrame:
        best = top_per_group(self.gatherer_volume_by_month(), ["month"], VOLUME_BY_MONTH, ["gatherer"])
        return sort_by_month(best)

    def gatherer_speciality(self) -> DataFrame:
        return top_per_group(self.gatherer_volume_by_fruit(), ["gatherer"], VOLUME_BY_FRUIT, ["fruit"])

    def best_earning_fruit_by_month(self) -> DataFrame:
        return top_per_group(self.fruit_revenue_by_month(), ["month"], FRUIT_BY_MONTH, ["fruit"])

    def best_earning_fruit_overall(self) -> DataFrame:
        return top_overall(self.fruit_revenue_overall(), FRUIT_OVERALL, ["fruit"])

    def least_earning_fruit_by_month(self) -> DataFrame:
        return bottom_per_group(self.fruit_revenue_by_month(), ["month"], FRUIT_BY_MONTH, ["fruit"])

    def least_earning_fruit_overall(self) -> DataFrame:
        return bottom_overall(self.fruit_revenue_overall(), FRUIT_OVERALL, ["fruit"])

    def best_revenue_gatherer_per_month(self) -> DataFrame:
        best = top_per_group(self.gatherer_revenue_by_month(), ["month"], GATHERER_BY_MONTH, ["gatherer"])
        return sort_by_month(best)

    def best_revenue_gatherer_overall(self) -> DataFrame:
        return top_overall(self.gatherer_revenue_overall(), GATHERER_OVERALL, ["gatherer"])

    def report(self, name: str) -> DataFrame:
        """The report called ``name`` (one of :data:`REPORT_NAMES`)."""
        if name not in REPORT_NAMES:
            raise ValueError(f"unknown report {name!r}; expected one of {', '.join(REPORT_NAMES)}")
        return getattr(self, name)()


def _from_tables(spark: SparkSession, tables_dir: str) -> HarvestReports:
    return HarvestReports.from_inputs(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


# Each function below reads the ``harvest`` and ``prices`` tables of a tables
# folder and returns one total or report.


def gatherer_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).gatherer_volume_by_month()


def gatherer_volume_by_fruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).gatherer_volume_by_fruit()


def fruit_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).fruit_revenue_by_month()


def fruit_revenue_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).fruit_revenue_overall()


def gatherer_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).gatherer_revenue_by_month()


def gatherer_revenue_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).gatherer_revenue_overall()


def best_gatherer_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).best_gatherer_per_month()


def gatherer_speciality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).gatherer_speciality()


def best_earning_fruit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).best_earning_fruit_by_month()


def best_earning_fruit_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).best_earning_fruit_overall()


def least_earning_fruit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).least_earning_fruit_by_month()


def least_earning_fruit_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).least_earning_fruit_overall()


def best_revenue_gatherer_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).best_revenue_gatherer_per_month()


def best_revenue_gatherer_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_tables(spark, tables_dir).best_revenue_gatherer_overall()


# DuckDB SQL stating what each total and report returns, over
# views named ``harvest`` and ``prices``. Widening the amount to
# DECIMAL(19,6) makes DuckDB multiply in 128 bits.

HARVEST_ROWS_SQL = (
    "SELECT gatherer, date, fruit, CAST(amount AS DECIMAL(18,6)) AS amount, "
    "substring(CAST(date AS VARCHAR), 1, 7) AS month FROM harvest"
)
PRICE_ROWS_SQL = "SELECT fruit, date, CAST(price AS DECIMAL(18,6)) AS price FROM prices"
_FACT_ROWS = (
    "SELECT h.gatherer, h.date, h.fruit, h.amount, p.price, "
    "CAST(h.amount AS DECIMAL(19,6)) * p.price AS revenue, h.month "
    "FROM harvest_rows h JOIN price_rows p ON h.date = p.date AND h.fruit = p.fruit"
)

# (source rows, keys, measure, total column) of each total.
_TOTALS = {
    "gatherer_volume_by_month": ("harvest_rows", ["month", "gatherer"], "amount", VOLUME_BY_MONTH),
    "gatherer_volume_by_fruit": ("harvest_rows", ["gatherer", "fruit"], "amount", VOLUME_BY_FRUIT),
    "fruit_revenue_by_month": ("fact_rows", ["month", "fruit"], "revenue", FRUIT_BY_MONTH),
    "fruit_revenue_overall": ("fact_rows", ["fruit"], "revenue", FRUIT_OVERALL),
    "gatherer_revenue_by_month": ("fact_rows", ["month", "gatherer"], "revenue", GATHERER_BY_MONTH),
    "gatherer_revenue_overall": ("fact_rows", ["gatherer"], "revenue", GATHERER_OVERALL),
}

# (total, group, tie-break, highest wins, sorted by month) of each report.
_PICKS = {
    "best_gatherer_per_month": ("gatherer_volume_by_month", ["month"], ["gatherer"], True, True),
    "gatherer_speciality": ("gatherer_volume_by_fruit", ["gatherer"], ["fruit"], True, False),
    "best_earning_fruit_by_month": ("fruit_revenue_by_month", ["month"], ["fruit"], True, False),
    "best_earning_fruit_overall": ("fruit_revenue_overall", [], ["fruit"], True, False),
    "least_earning_fruit_by_month": ("fruit_revenue_by_month", ["month"], ["fruit"], False, False),
    "least_earning_fruit_overall": ("fruit_revenue_overall", [], ["fruit"], False, False),
    "best_revenue_gatherer_per_month": ("gatherer_revenue_by_month", ["month"], ["gatherer"], True, True),
    "best_revenue_gatherer_overall": ("gatherer_revenue_overall", [], ["gatherer"], True, False),
}


def report_sql(name: str, harvest_rows: str = HARVEST_ROWS_SQL, price_rows: str = PRICE_ROWS_SQL) -> str:
    """DuckDB SQL of the total or report ``name``.

    ``harvest_rows`` must give ``(gatherer, date, fruit, amount, month)`` and
    ``price_rows`` ``(fruit, date, price)`` with decimal measures.
    """
    head = f"WITH harvest_rows AS ({harvest_rows}),\nprice_rows AS ({price_rows}),\nfact_rows AS ({_FACT_ROWS})\n"
    total_name = _PICKS[name][0] if name in _PICKS else name
    source, keys, measure, alias = _TOTALS[total_name]
    k = ", ".join(keys)
    totals = f"SELECT {k}, CAST(round(sum({measure}), 2) AS DOUBLE) AS {alias} FROM {source} GROUP BY {k}"
    if name in _TOTALS:
        return head + totals
    _, group, ties, highest, by_month = _PICKS[name]
    direction = "DESC NULLS LAST" if highest else "ASC NULLS FIRST"
    order = ", ".join([f"{alias} {direction}"] + [f"{t} ASC NULLS LAST" for t in ties])
    partition = f"PARTITION BY {', '.join(group)} " if group else ""
    sql = (
        f"{head}SELECT {k}, {alias} FROM (\n"
        f"  SELECT *, row_number() OVER ({partition}ORDER BY {order}) AS pos FROM ({totals}) totals\n"
        f") ranked WHERE pos = 1"
    )
    return sql + ("\nORDER BY month ASC NULLS FIRST" if by_month else "")


GATHERER_VOLUME_BY_MONTH_SQL = report_sql("gatherer_volume_by_month")
GATHERER_VOLUME_BY_FRUIT_SQL = report_sql("gatherer_volume_by_fruit")
FRUIT_REVENUE_BY_MONTH_SQL = report_sql("fruit_revenue_by_month")
FRUIT_REVENUE_OVERALL_SQL = report_sql("fruit_revenue_overall")
GATHERER_REVENUE_BY_MONTH_SQL = report_sql("gatherer_revenue_by_month")
GATHERER_REVENUE_OVERALL_SQL = report_sql("gatherer_revenue_overall")
BEST_GATHERER_PER_MONTH_SQL = report_sql("best_gatherer_per_month")
GATHERER_SPECIALITY_SQL = report_sql("gatherer_speciality")
BEST_EARNING_FRUIT_BY_MONTH_SQL = report_sql("best_earning_fruit_by_month")
BEST_EARNING_FRUIT_OVERALL_SQL = report_sql("best_earning_fruit_overall")
LEAST_EARNING_FRUIT_BY_MONTH_SQL = report_sql("least_earning_fruit_by_month")
LEAST_EARNING_FRUIT_OVERALL_SQL = report_sql("least_earning_fruit_overall")
BEST_REVENUE_GATHERER_PER_MONTH_SQL = report_sql("best_revenue_gatherer_per_month")
BEST_REVENUE_GATHERER_OVERALL_SQL = report_sql("best_revenue_gatherer_overall")
