"""Small hand-made harvest and price deliveries with answers worked out by hand.

All rows here are made up for the tests.

``basic``: two months; one harvest has no price and one price has no
harvest, and the weight winner differs from the revenue winner.

``edge``: each month isolates one rule: totals tied after rounding (2023-01),
an all-NULL fruit that earns least (2023-02), a doubled price (2023-03), a
month without prices (2023-04), a NULL gatherer and a negative amount
(2023-05), decimal rounding (2023-06), January of another year (2024-01) and
a NULL date that never joins.
"""

from __future__ import annotations

from pathlib import Path

BASIC_HARVEST = """gatherer,date,fruit,amount
Ada,2024-01-05,apple,10.5
Ada,2024-01-06,pear,4.0
Bo,2024-01-05,cherry,3.0
Bo,2024-01-06,apple,6.25
Cy,2024-01-07,pear,20.0
Ada,2024-02-01,cherry,1.0
Bo,2024-02-01,apple,12.0
Cy,2024-02-02,pear,8.0
Cy,2024-02-01,cherry,2.5
"""

BASIC_PRICES = """fruit,date,price
apple,2024-01-05,1.20
apple,2024-01-06,1.10
pear,2024-01-06,2.00
cherry,2024-01-05,7.50
apple,2024-02-01,1.00
cherry,2024-02-01,6.00
pear,2024-02-02,3.00
plum,2024-02-02,3.00
"""

BASIC_EXPECTED = {
    "best_gatherer_per_month": [("2024-01", "Cy", 20.0), ("2024-02", "Bo", 12.0)],
    "gatherer_speciality": [("Ada", "apple", 10.5), ("Bo", "apple", 18.25), ("Cy", "pear", 28.0)],
    "best_earning_fruit_by_month": [("2024-01", "cherry", 22.5), ("2024-02", "pear", 24.0)],
    "best_earning_fruit_overall": [("cherry", 43.5)],
    "least_earning_fruit_by_month": [("2024-01", "pear", 8.0), ("2024-02", "apple", 12.0)],
    "least_earning_fruit_overall": [("apple", 31.48)],
    "best_revenue_gatherer_per_month": [("2024-01", "Bo", 29.38), ("2024-02", "Cy", 39.0)],
    "best_revenue_gatherer_overall": [("Bo", 41.38)],
}

EDGE_HARVEST = """gatherer,date,fruit,amount
Ada,2023-01-01,apple,5.001
Bo,2023-01-01,apple,5.004
Ada,2023-02-01,apple,
Bo,2023-02-01,pear,2.0
Ada,2023-03-01,apple,2.0
Cy,2023-04-01,plum,9.0
,2023-05-01,apple,4.0
Bo,2023-05-01,pear,-1.0
Ada,2023-06-01,apple,0.15
Bo,2024-01-01,pear,1.0
Cy,,plum,1.0
"""

EDGE_PRICES = """fruit,date,price
apple,2023-01-01,1.0
apple,2023-02-01,1.0
pear,2023-02-01,1.0
apple,2023-03-01,1.0
apple,2023-03-01,3.0
apple,2023-05-01,1.0
pear,2023-05-01,2.0
apple,2023-06-01,1.5
pear,2024-01-01,1.0
plum,,5.0
"""

EDGE_EXPECTED = {
    "best_gatherer_per_month": [
        (None, "Cy", 1.0),
        ("2023-01", "Ada", 5.0),
        ("2023-02", "Bo", 2.0),
        ("2023-03", "Ada", 2.0),
        ("2023-04", "Cy", 9.0),
        ("2023-05", None, 4.0),
        ("2023-06", "Ada", 0.15),
        ("2024-01", "Bo", 1.0),
    ],
    "gatherer_speciality": [(None, "apple", 4.0), ("Ada", "apple", 7.15), ("Bo", "apple", 5.0), ("Cy", "plum", 10.0)],
    "best_earning_fruit_by_month": [
        ("2023-01", "apple", 10.01),
        ("2023-02", "pear", 2.0),
        ("2023-03", "apple", 8.0),
        ("2023-05", "apple", 4.0),
        ("2023-06", "apple", 0.23),
        ("2024-01", "pear", 1.0),
    ],
    "best_earning_fruit_overall": [("apple", 22.23)],
    "least_earning_fruit_by_month": [
        ("2023-01", "apple", 10.01),
        ("2023-02", "apple", None),
        ("2023-03", "apple", 8.0),
        ("2023-05", "pear", -2.0),
        ("2023-06", "apple", 0.23),
        ("2024-01", "pear", 1.0),
    ],
    "least_earning_fruit_overall": [("pear", 1.0)],
    "best_revenue_gatherer_per_month": [
        ("2023-01", "Ada", 5.0),
        ("2023-02", "Bo", 2.0),
        ("2023-03", "Ada", 8.0),
        ("2023-05", None, 4.0),
        ("2023-06", "Ada", 0.23),
        ("2024-01", "Bo", 1.0),
    ],
    "best_revenue_gatherer_overall": [("Ada", 13.23)],
}

FIXTURES = {
    "basic": (BASIC_HARVEST, BASIC_PRICES, BASIC_EXPECTED),
    "edge": (EDGE_HARVEST, EDGE_PRICES, EDGE_EXPECTED),
}


def write_delivery(folder: str, name: str) -> tuple[str, str, dict]:
    """Write a fixture's two CSV files into ``folder``; return their paths and expected rows."""
    harvest, prices, expected = FIXTURES[name]
    base = Path(folder) / name
    base.mkdir(parents=True, exist_ok=True)
    (base / "harvest.csv").write_text(harvest)
    (base / "prices.csv").write_text(prices)
    return str(base / "harvest.csv"), str(base / "prices.csv"), expected
