from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import attrition


def test_job_fits_the_selected_features_with_the_best_settings(spark, sf_mid, monkeypatch):
    # Made up for the test: attrition depends on all numerics together.
    df = attrition.employees(spark, sf_mid)
    total = sum(attrition.min_max_columns(attrition.minmax_params(df, attrition.NUMERICS)), F.lit(0.0))
    middle = df.select(total.alias("t")).agg(F.median("t")).first()[0]
    df = df.withColumn("attrition_flag", (total > middle).cast("int")).withColumn(attrition.LABEL, F.when(F.col("attrition_flag") == 1, "Yes").otherwise("No")).cache()
    ranges = list(attrition.TUNED.values())
    points = [np.array([lo for lo, _ in ranges], float), np.array([hi for _, hi in ranges], float)]
    fitted, select = {}, attrition.selected_features

    def selected(rows):
        fitted["selected"] = select(rows)
        return fitted["selected"]

    def predictions(data, feats, out_dir, **settings):
        fitted.update(settings, feats=feats)
        return data.filter("_test").select(attrition.KEY, "attrition_flag", F.lit(0.5).alias("p_pooled"), F.lit(0).alias("predicted"))

    monkeypatch.setattr(attrition, "employees", lambda *args: df)
    monkeypatch.setattr(attrition, "selected_features", selected)
    monkeypatch.setattr(attrition, "search_settings", lambda *args: (points, [0.6, 0.8]))
    monkeypatch.setattr(attrition, "bagged_predictions", predictions)
    steps = {r["step"]: r["value"] for r in attrition.attrition_modelling_job(spark, sf_mid).collect()}
    assert (fitted["params"], fitted["weights"]) == attrition.tuned_settings(points[1], 20)

    _, feats, kept = fitted["selected"]
    assert feats == fitted["feats"] and steps["kept_by_chi_square"] == sum(kept.values())
    assert 0 < sum(kept.values()) < len(kept)
    for feature, stays in kept.items():
        assert stays == any(f == feature or (feature in attrition.CATEGORICALS and f.startswith(f"{feature}_")) for f in feats)
    assert any(f.startswith("component_") or f == "cluster_distance" for f in feats)
