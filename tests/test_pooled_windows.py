"""The pooled window forecasters learn what MLlib's linear regression learns, in one pass over the series."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from driftloop.operators.windows import fit_pooled, window_features


@pytest.mark.parametrize("multirate", [False, True])
def test_one_pass_gives_the_coefficients_of_mllib(spark, multirate):
    n_in, n_out = 14, 3
    random = np.random.default_rng(1)
    series = {f"s{i}": random.random(40 + i) + np.sin(np.arange(40 + i)) for i in range(4)}
    rows = spark.createDataFrame([(name, t, float(v)) for name, values in series.items() for t, v in enumerate(values)], "sku string, ts int, scaled double")
    group = f"pooled-fit-{multirate}"
    spark.sparkContext.setJobGroup(group, "fit of all output steps")
    found = fit_pooled(rows, n_in, n_out, multirate)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("after", "")
    windows = [values[i:i + n_in + n_out] for values in series.values() for i in range(len(values) - n_in - n_out + 1)]
    for step in range(n_out):
        table = spark.createDataFrame([(Vectors.dense(window_features(w[:n_in], multirate)), float(w[n_in + step])) for w in windows], ["features", "label"])
        known = LinearRegression(solver="normal", regParam=1e-3, elasticNetParam=0.0, standardization=False).fit(table)
        assert found[step] == pytest.approx(np.r_[known.intercept, known.coefficients.toArray()], abs=1e-6)
    assert jobs <= 3
