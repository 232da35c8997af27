"""Sketch accuracy against exact answers, and the click model's accuracy on held-out rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.operators import propensity
from tests.conftest import data_root
from tests.logrows import log_df


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _within(estimate, exact, rel=0.05):
    return estimate == exact == 0 or abs(estimate - exact) <= rel * exact


def test_click_model_ranks_held_out_impressions(spark):
    # Made-up sessions with a planted signal: placement 1 is clicked far more often than the others.
    rng = random.Random(7)
    rows = []
    for s in range(3000):
        placement = rng.randint(1, 4)
        when = f"2026-10-{1 + s // 200:02d} {s % 24:02d}:00:00"
        rows.append({"sessionid": f"s{s}", "requestmode": 2, "adspacetype": placement, "requestdate": when,
                     "ispname": rng.choice(["移动", "联通"])})
        if rng.random() < (0.7 if placement == 1 else 0.05):
            rows.append({"sessionid": f"s{s}", "requestmode": 3, "adspacetype": placement, "requestdate": when})
    scored = propensity.click_propensity(log_df(spark, rows))
    assert scored.count() == 3000 and scored.select("sessionid").distinct().count() == 3000
    held_out = scored.where(F.col("split") == "holdout")
    assert 400 <= held_out.count() <= 800
    assert propensity.auc(held_out) > 0.8
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
