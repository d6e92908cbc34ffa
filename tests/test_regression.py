from __future__ import annotations

import pytest

from wardlight.models import regression

FEATURES = regression.Features(
    categories={"code": "id % 7"}, numbers={"age": "id % 90"}
)


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (regression.predict_value, "id % 7"),
        (regression.predict_chance, "id % 7 > id % 5"),
    ],
)
def test_warns_only_when_fit_does_not_converge(
    spark, monkeypatch, caplog, predict, label
):
    df = spark.range(500)
    predict(df, df, FEATURES, label)
    assert "not converged" not in caplog.text
    monkeypatch.setitem(regression._SOLVER_PARAMS, "maxIter", 1)
    predict(df, df, FEATURES, label)
    assert "not converged after 1 iterations" in caplog.text
