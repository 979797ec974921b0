"""Binary head on an embedding column: held-out accuracy on separable made-up vectors."""

import numpy as np

from weft.plans import weather


def test_head_learns_held_out(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 16)).astype("float32")
    y = (x[:, 0] + 0.5 * x[:, 3] > 0).astype(int)
    rows = [(i, [float(v) for v in x[i]], int(y[i])) for i in range(len(x))]
    rows.append((600, None, 1))  # a row without an embedding is left out
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, target int")
    report = {r["split"]: r for r in weather.train_embedding_head(df, "vec_id", "embedding", "target",
                                                                 hidden=16, max_iter=60).collect()}
    assert set(report) == {"train", "test"}
    assert report["train"]["rows"] + report["test"]["rows"] == 600
    assert report["test"]["accuracy"] > 0.85
    assert report["test"]["auc"] > 0.9
