"""A plain-Python statement of the reports, for comparing with Spark on small inputs.

Rows are tuples; measures are ``Decimal`` or None. Everything is computed the
slow, obvious way: every harvest row is paired with every price row.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


def _month(date):
    return None if date is None else str(date)[:7]


def _round(total):
    return None if total is None else float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _totals(rows, key, measure):
    sums, seen = defaultdict(lambda: None), set()
    for r in rows:
        k = key(r)
        seen.add(k)
        v = measure(r)
        if v is not None:
            sums[k] = v if sums[k] is None else sums[k] + v
    return {k: _round(sums[k]) for k in seen}


def _text_key(v):
    # Ascending code-point order, NULL last.
    return (v is None, "" if v is None else v)


def _winner(items, highest, tie):
    def order(item):
        value = item[1]
        if highest:
            first = (value is None, -value if value is not None else 0)
        else:
            first = (value is not None, value if value is not None else 0)
        return (first, _text_key(tie(item[0])))

    return min(items, key=order)


def facts(harvest, prices):
    """(gatherer, date, fruit, amount, price, revenue, month) for every matching pair."""
    out = []
    for g, d, f, a in harvest:
        for pf, pd, p in prices:
            if d is not None and f is not None and d == pd and f == pf:
                rev = None if a is None or p is None else a * p
                out.append((g, d, f, a, p, rev, _month(d)))
    return out


def reports(harvest, prices):
    """The eight reports as sorted lists of tuples (per-month reports in month order)."""
    fs = facts(harvest, prices)
    vol_month = _totals(harvest, lambda r: (_month(r[1]), r[0]), lambda r: r[3])
    vol_fruit = _totals(harvest, lambda r: (r[0], r[2]), lambda r: r[3])
    fruit_month = _totals(fs, lambda r: (r[6], r[2]), lambda r: r[5])
    fruit_all = _totals(fs, lambda r: r[2], lambda r: r[5])
    gath_month = _totals(fs, lambda r: (r[6], r[0]), lambda r: r[5])
    gath_all = _totals(fs, lambda r: r[0], lambda r: r[5])

    def per_group(totals, highest):
        groups = defaultdict(list)
        for (group, entity), value in totals.items():
            groups[group].append(((group, entity), value))
        picked = [_winner(items, highest, lambda k: k[1]) for items in groups.values()]
        return sorted(((k[0], k[1], v) for k, v in picked), key=lambda r: (r[0] is not None, r[0] or ""))

    def overall(totals, highest):
        if not totals:
            return []
        k, v = _winner(list(totals.items()), highest, lambda k: k)
        return [(k, v)]

    return {
        "best_gatherer_per_month": per_group(vol_month, True),
        "gatherer_speciality": per_group(vol_fruit, True),
        "best_earning_fruit_by_month": per_group(fruit_month, True),
        "best_earning_fruit_overall": overall(fruit_all, True),
        "least_earning_fruit_by_month": per_group(fruit_month, False),
        "least_earning_fruit_overall": overall(fruit_all, False),
        "best_revenue_gatherer_per_month": per_group(gath_month, True),
        "best_revenue_gatherer_overall": overall(gath_all, True),
    }
