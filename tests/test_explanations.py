import numpy as np
import pytest
from loanlens.plans.explain import top_reasons


def test_top_reasons_add_up_to_the_score(spark):
    rows = [(1, "a", 0.1, 0.5), (1, "b", -0.3, 0.5), (1, "c", 0.1, 0.5), (1, "d", 0.05, 0.5), (2, "a", 0.0, 0.5)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, feature string, contribution double, base_value double")
    got = sorted(tuple(r) for r in top_reasons(df, top=2).collect())
    want = [(1, 1, "b", -0.3, 0.2, 0.5), (1, 2, "a", 0.1, 0.3, 0.5), (1, 3, "other", 0.15, 0.45, 0.5),
            (2, 1, "a", 0.0, 0.5, 0.5), (2, 3, "other", 0.0, 0.5, 0.5)]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for r, w in zip(got, want):
        assert r[3:] == pytest.approx(w[3:])
