"""Card histories and threshold backtests against plain loops, on transactions made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.metrics import threshold_backtest

START = dt.datetime(2020, 1, 1)


def _transactions() -> list[tuple]:
    """Card 1 has most rows; times fall on exact hours and days, often the same for several rows."""
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        card = 1 if rng.random() < 0.6 else rng.randint(2, 30)
        at = START + dt.timedelta(hours=rng.randint(0, 24 * 70), seconds=rng.choice([0, 0, 1, 1800]))
        rows.append((f"t{i}", card, at, rng.randint(0, 9000) / 100, int(rng.random() < 0.02), rng.choice(["Alba", " Alba\t", "alba", " Bel", "Bel", "", None, "Cor"])))
    return rows


@pytest.fixture(scope="module")
def kept(spark):
    columns = "trans_num string, cc_num bigint, trans_date_trans_time timestamp_ntz, amount_cad double, is_fraud int, merchant string"
    return spark.createDataFrame(_transactions(), columns).repartition(5).cache()


def _f2(rows: list, threshold: float) -> float:
    tp = sum(r[1] for r in rows if r[2] >= threshold)
    alerts, frauds = sum(r[2] >= threshold for r in rows), sum(r[1] for r in rows)
    return 5 * tp / (4 * frauds + alerts) if tp else 0.0


def test_threshold_backtest(spark):
    rng = random.Random(9)
    rows = []
    for i in range(900):
        fraud = int(rng.random() < 0.1)
        # The second month has no rows at all, and the first no fraud.
        at = START + dt.timedelta(days=rng.choice([rng.randint(0, 30), rng.randint(60, 200)]))
        fraud = fraud if at.month > 1 else 0
        rows.append((at, fraud, round(min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * fraud, 0.2))), 3), rng.randint(1, 900) / 4))
    frame = spark.createDataFrame(rows, "at timestamp_ntz, is_fraud int, fraud_prob double, amount_cad double").repartition(4)
    got = [r.asDict() for r in threshold_backtest(frame, "at").collect()]
    months = sorted({(r[0].year, r[0].month) for r in rows})
    assert [(r["year"], r["month_num"]) for r in got] == months[1:]
    for row in got:
        month = row["year"], row["month_num"]
        old = [r for r in rows if (r[0].year, r[0].month) < month]
        own = [r for r in rows if (r[0].year, r[0].month) == month]
        grid = [(10 + 5 * i) / 1000 for i in range(178)]
        tuned = max(grid, key=lambda t: (round(_f2(old, t), 12), -t))
        assert row["tuned_threshold"] == tuned
        amounts = [r[3] for r in own if r[1]]
        mean = sum(amounts) / len(amounts) if amounts else 0.0
        assert (row["transactions"], row["frauds"]) == (len(own), len(amounts))
        for name, t in (("default", 0.5), ("tuned", tuned)):
            tp = sum(r[1] for r in own if r[2] >= t)
            fp = sum(1 - r[1] for r in own if r[2] >= t)
            assert row[f"f2_{name}"] == pytest.approx(_f2(own, t))
            assert row[f"net_benefit_{name}"] == pytest.approx((2 * tp - len(amounts)) * mean - 25 * fp)
    # Later months change nothing.
    earlier = [r.asDict() for r in threshold_backtest(frame.where("at < '2020-05-01'"), "at").collect()]
    assert earlier == got[: len(earlier)]


def test_mean_is_rounded_half_up_once(spark):
    from fraudlens.functions.expr import mean_2dp

    scores = spark.createDataFrame([(Decimal("55.55"),), (Decimal("70.32"),)], "s decimal(5,2)")
    assert scores.agg(mean_2dp(F.sum("s"), F.count("s"))).first()[0] == Decimal("62.94")
