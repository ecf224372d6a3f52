"""The shared Newton fit of many logistic models agrees with MLlib's single fits."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from quarry.operators.logistic_grid import fit_logistic_grid, log_grid


def test_grid_fit_matches_mllib(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) * [1.0, 5.0, 0.5]
    y = (x @ [0.8, -0.2, 1.5] + rng.normal(size=400) > 0).astype(int)
    rows = [(x[i].tolist(), int(y[i]), int(i % 3)) for i in range(400)]  # made-up points for the test
    df = spark.createDataFrame(rows, "features array<double>, label int, fold int").persist()
    cs = [0.01, 1.0]
    w = fit_logistic_grid(df, cs, 3)
    train = df.filter("fold != 1").withColumn("fv", array_to_vector("features"))
    n = train.count()
    for j, c in enumerate(cs):
        m = LogisticRegression(featuresCol="fv", labelCol="label", regParam=1.0 / (c * n),
                               standardization=False, maxIter=1000, tol=1e-12).fit(train)
        ref = np.append(m.coefficients.toArray(), m.intercept)
        assert np.allclose(w[1, j], ref, atol=1e-5)


def test_log_grid_ends():
    g = log_grid(-3.0, 1.0, 500)
    assert len(g) == 500 and abs(g[0] - 0.001) < 1e-15 and abs(g[-1] - 10.0) < 1e-12
