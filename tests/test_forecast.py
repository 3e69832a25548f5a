"""The weekly forecast: its rows against plain loops, no look ahead, and better than a yearly average."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from hexwatch.operators.forecast import risk_forecast

LOCAL = ZoneInfo("America/Toronto")


def monday(age: int) -> datetime:
    """Local midnight, in UTC, of the Monday ``age`` weeks before the latest one."""
    day = datetime(2024, 6, 3) - timedelta(weeks=age)
    return day - day.replace(tzinfo=LOCAL).utcoffset()


def forecasts(spark, counts):
    rows = [("9:%d:%d" % at, monday(age), n) for (at, age), n in counts.items()]
    panel = spark.createDataFrame(rows, "cell string, week_start timestamp, count long")
    return {(r.week_start, r.cell): r for r in risk_forecast(panel).collect()}


@pytest.fixture(scope="module")
def bursts():
    """A made-up panel of 130 weeks: incidents are followed by others in the same cell or next to it."""
    rng, counts = random.Random(4), {}
    for age in range(129, -1, -1):
        for _ in range(6):
            at = (rng.randint(0, 14), rng.randint(0, 14))
            counts[at, age] = counts.get((at, age), 0) + 1
        for (q, r), before in [k for k in counts if k[1] == age + 1]:
            for _ in range(counts[(q, r), before]):
                if rng.random() < 0.6:
                    at = rng.choice([(q, r), (q, r), (q + 1, r), (q, r + 1)])
                    counts[at, age] = counts.get((at, age), 0) + 1
    return counts


def test_rows_and_baseline(spark, bursts):
    result = forecasts(spark, bursts)
    expected = {}
    for age in [*range(1, 9), -1]:
        known = {at for at, a in bursts if a > age}
        c = {at: sum(bursts.get((at, a), 0) for a in range(age + 1, age + 53)) / 52 for at in known}
        mean = sum(c.values()) / len(c)
        for at in known:
            expected[monday(age), "9:%d:%d" % at] = (0.9 * c[at] + 0.1 * mean, bursts.get((at, age), 0) if age > 0 else None)
    assert result.keys() == expected.keys()
    for key, (baseline, actual) in expected.items():
        assert (result[key].baseline, result[key].actual) == (pytest.approx(baseline), actual)


def test_learns_what_follows_an_incident(spark, bursts):
    past = [r for r in forecasts(spark, bursts).values() if r.actual is not None]

    def deviance(column):
        return 2 * sum((r.actual * math.log(r.actual / r[column]) if r.actual else 0) - r.actual + r[column] for r in past)

    assert deviance("forecast") < 0.9 * deviance("baseline")


def test_later_incidents_change_nothing(spark, bursts):
    changed = {k: n for k, n in bursts.items() if k[1] > 4} | {((3, 3), 4): 50, ((40, 40), 2): 9, ((1, 1), 0): 70}
    before, after = forecasts(spark, bursts), forecasts(spark, changed)
    for age in range(4, 9):
        for (week, cell), r in before.items():
            if week == monday(age):
                assert after[week, cell].forecast == pytest.approx(r.forecast)


def test_short_and_quiet_histories(spark):
    assert forecasts(spark, {}) == {}
    # A single incident: only the coming week has a row. A cell quiet for years still gets a forecast above zero.
    assert [k[0] for k in forecasts(spark, {((0, 0), 0): 1})] == [monday(-1)]
    result = forecasts(spark, {((0, 0), 300): 1, ((9, 9), 0): 1})
    assert all(r.forecast > 0 and math.isfinite(r.forecast) for r in result.values()) and len(result) == 10
