"""Learned jobs: held-out quality of the failure model, shape of template families."""

import os

from pyspark.sql import functions as F

from stepwise.jobs import models
from stepwise.sources.readers import read_table


def ranking(rows) -> float:
    """Chance that a failed run is ranked above one that did not fail; ties count half."""
    bad, good = ([r.p_fail for r in rows if bool(r.label) is x] for x in (True, False))
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))


def test_failure_model_ranks_held_out_runs(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scored = models.failure_model(
        read_table(spark, base, "runs"), read_table(spark, base, "templates"), read_table(spark, base, "run_events")
    )
    test = scored.where(F.col("split") == "test").collect()
    assert len(test) > 50
    assert all(0.0 <= r.p_fail <= 1.0 for r in test)
    assert ranking(test) > 0.5
    # Requests naming no stored template always fail; the model must rank them high.
    unknown = scored.join(
        read_table(spark, base, "runs").join(read_table(spark, base, "templates"), F.col("template_id") == F.col("id"), "left_anti").select("run_id"),
        "run_id",
    ).agg(F.avg("p_fail")).first()[0]
    overall = scored.agg(F.avg("p_fail")).first()[0]
    assert unknown > overall
