"""Each year's model knows only outcomes from before that year."""

import datetime
import random

import pytest

from tenure.operators import features
from tenure.operators.backtest import backtest
from tenure.operators.models import Spec


def made_rows(later_labels):
    """Contributors made up for the test: those who come back have short gaps."""
    rng = random.Random(4)
    rows = []
    for i in range(90):
        cutoff = datetime.datetime(2020 + i % 3, 1 + i % 12, 5, tzinfo=datetime.timezone.utc)
        end = cutoff + datetime.timedelta(days=180)
        back = rng.random() < 0.6
        noise = rng.random()
        label = int(back) if end.year < 2022 else later_labels(back)
        rows.append((i, rng.randrange(4) / 3, "NONE" if i % 2 else None, (1 if back else 3) + noise, i % 50, label, cutoff, end))
    return rows


SCHEMA = (
    "user_id long, frac_merged double, author_association string, avg_days_between_prs double, "
    "days_to_reach_Nth_pr long, label int, cutoff timestamp, outcome_end timestamp"
)


@pytest.mark.parametrize("spec", [
    Spec("logistic", "4", {"c": 1.0}), Spec("binned_trees", "4", {"trees": 20, "depth": 3, "rate": 0.3}),
])
def test_later_outcomes_change_no_earlier_model(spark, spec):
    real, turned = (made_rows(f) for f in (int, lambda back: 1 - back))
    got, other = (
        {r["year"]: r for r in backtest(spark.createDataFrame(rows, SCHEMA), spec).collect()} for rows in (real, turned)
    )
    assert sorted(got) == [2020, 2021, 2022]
    for year, line in got.items():
        test = [r for r in real if r[6].year == year]
        assert line["train_rows"] == sum(r[7].year < year for r in real)
        assert (line["test_rows"], line["returned"]) == (len(test), sum(r[5] for r in test))
        assert line["always_f1"] == pytest.approx(2 * line["returned"] / (len(test) + line["returned"]))
    assert got[2020]["f1"] is None and got[2021]["f1"] > 0.9 and got[2022]["f1"] > 0.9
    # the model of 2022 still expects short gaps to come back, so turned outcomes are all missed
    assert other[2022]["f1"] < 0.1
    assert backtest(spark.createDataFrame([], SCHEMA), spec).count() == 0


def test_features_of_all_years_are_scored_together(spark, monkeypatch):
    scored = []
    real = features._information
    monkeypatch.setattr(features, "_information", lambda *a, **k: scored.append(1) or real(*a, **k))
    lines = backtest(spark.createDataFrame(made_rows(int), SCHEMA), Spec("logistic", "2", {"c": 1.0})).collect()
    assert sum(r["f1"] is not None for r in lines) == 2
    assert len(scored) == 1
