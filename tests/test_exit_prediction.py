"""Exit prediction counts only rounds announced by the crawl it scores."""

from __future__ import annotations

import datetime as dt

from stakeflow.plans.learning import exit_prediction


def test_later_rounds_are_not_counted(spark):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 6, 1)
    rows = [(f"C{i}", "Tech", "SE", "Fund I", "2015-06", None, None, "current", first) for i in range(8)]
    rows += [(f"C{i}", "Tech", "SE", "Fund I", "2015-06", None, None, "current" if i % 2 else "divested", last) for i in range(8)]
    holdings = spark.createDataFrame(rows, "company_name string, sector string, country string, fund string, entry string, "
                                           "exit string, sdg array<string>, listing string, crawl_date date")
    days = [dt.date(2016, 1, 1), dt.date(2026, 6, 1), dt.date(2026, 6, 2), None]
    rounds = spark.createDataFrame(
        [(k, "C1", d, "seed", "1", "Ann", None, dt.datetime(2026, 7, 1)) for k, d in enumerate(days)],
        "round_id long, company_name string, announced_on date, investment_type string, investor_count string, "
        "investor_names string, raised_amount_usd decimal(18,0), ingested_at timestamp")
    found = {r.company_name: r.n_rounds for r in exit_prediction(holdings, rounds).collect()}
    assert found == {"C1": 2.0, "C3": 0.0, "C5": 0.0, "C7": 0.0}
