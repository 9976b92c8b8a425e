"""Monthly retention against a month-by-month count over sets of active customers."""

from __future__ import annotations

import datetime as dt

from landfall.operators.spend import monthly_retention

UTC = dt.timezone.utc


def brute_force(rows):
    """month -> (active, new, retained, returning, churned), straight from the definitions."""
    active: dict[dt.date, set] = {}
    for customer, ts in rows:
        month = ts.astimezone(UTC).date().replace(day=1)
        active.setdefault(month, set()).add(customer)

    def month_before(m: dt.date) -> dt.date:
        return (m - dt.timedelta(days=1)).replace(day=1)

    out = {}
    for m, now in active.items():
        before = set().union(*[s for k, s in active.items() if k < m])
        last = active.get(month_before(m), set())
        new = now - before
        retained = now & last
        returning = now - new - retained
        out[m] = (len(now), len(new), len(retained), len(returning), len(last - now))
    return out


def test_monthly_retention_matches_set_counts(spark):
    def at(y, mo, d, h=12, mi=0, s=0):
        return dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)

    rows = [
        ("A", at(2024, 1, 3)), ("A", at(2024, 1, 20)),  # two in one month
        ("A", at(2024, 2, 1, 0, 0, 0)),  # first instant of a month
        ("A", at(2024, 4, 30, 23, 59, 59)),  # back after a month away
        ("B", at(2024, 2, 29)),  # leap day, never seen again
        ("C", at(2023, 12, 31, 23, 59, 59)), ("C", at(2024, 1, 1, 0, 0, 0)),  # year boundary
        ("D", at(2024, 3, 15)), ("D", at(2024, 3, 15)),  # the same row twice
        ("E", at(2024, 1, 10)), ("E", at(2024, 6, 10)),  # May has no active customer at all
        ("F", at(2024, 6, 1)), ("F", at(2024, 7, 1)), ("F", at(2024, 8, 1)),
        ("", at(2024, 7, 5)),  # an empty id is an id like any other
    ]
    df = spark.createDataFrame(
        [(f"t{i}", c, ts, 1.0) for i, (c, ts) in enumerate(rows)],
        "transaction_id string, customer_id string, transaction_dttm timestamp, amount double",
    )
    got = {
        r["month_date"]: (
            r["active_customers"],
            r["new_customers"],
            r["retained_customers"],
            r["returning_customers"],
            r["churned_customers"],
        )
        for r in monthly_retention(df).collect()
    }
    expected = brute_force(rows)
    assert got == expected
    assert got[dt.date(2024, 4, 1)] == (1, 0, 0, 1, 1)  # A returns; D, active in March, is gone
    assert dt.date(2024, 5, 1) not in got


def test_monthly_retention_adds_up_on_the_tables(spark, data_root):
    from landfall.plans.reports import monthly_customer_retention, monthly_totals

    folder = f"{data_root}/odd"
    retention = {r["month_date"]: r for r in monthly_customer_retention(spark, folder).collect()}
    totals = {r["month_date"]: r for r in monthly_totals(spark, folder).collect()}
    assert retention.keys() == totals.keys()
    for month, r in retention.items():
        assert r["active_customers"] == totals[month]["active_customers"]
        assert r["active_customers"] == (
            r["new_customers"] + r["retained_customers"] + r["returning_customers"]
        )
    assert sum(r["new_customers"] for r in retention.values()) == len(
        {r["customer_id"] for r in spark.read.parquet(f"{folder}/staged_transactions.parquet")
         .select("customer_id").distinct().collect()}
    )
