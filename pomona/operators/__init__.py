"""Relational building blocks: the price join, grouped totals and ranking."""

from pomona.operators.join import (
    harvest_price_join,
    harvest_with_prices,
    priced_lines,
    revenue_facts,
)
from pomona.operators.ranking import (
    bottom_overall,
    bottom_per_group,
    rank_filter,
    sort_by_month,
    top_overall,
    top_per_group,
    with_rank,
)
from pomona.operators.totals import grouped_total

__all__ = [
    "bottom_overall",
    "bottom_per_group",
    "grouped_total",
    "harvest_price_join",
    "harvest_with_prices",
    "priced_lines",
    "rank_filter",
    "revenue_facts",
    "sort_by_month",
    "top_overall",
    "top_per_group",
    "with_rank",
]
