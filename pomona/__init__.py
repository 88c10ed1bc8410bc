"""Harvest revenue reporting on Spark.

Reads fruit picking records and a daily market price series, pairs each
harvest with that day's prices, totals weight and revenue by month, gatherer
and fruit, and picks the winners of eight reports. All arithmetic is exact
decimal and every tie has a fixed winner, so results do not depend on how
the data is split across tasks.
"""

from pomona.plans.reports import REPORT_NAMES, HarvestReports, harvest_summary

__all__ = ["REPORT_NAMES", "HarvestReports", "harvest_summary"]
