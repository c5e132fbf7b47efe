"""The stored feature list, request records and score calibration."""

import json
import math
import random
import tempfile

import pytest

from loanlens.plans import preparation
from loanlens.plans.calibration import fit_calibration, score_calibration
from loanlens.sources.tables import read_table


def test_feature_table_follows_the_stored_list(spark, sf_tiny):
    table = preparation.feature_table_build(spark, sf_tiny)
    listed = preparation.stored_feature_list()
    assert table.columns == ["SK_ID_CURR", "TARGET", *listed]
    apps = read_table(spark, sf_tiny, "application_train").toPandas().set_index("SK_ID_CURR")
    rows = table.toPandas().set_index("SK_ID_CURR")
    assert rows[listed].notna().all().all() and rows.index.is_unique
    mode = apps.EXT_SOURCE_1.loc[apps.index.intersection(rows.index)].mode().min()
    missing = apps.index[apps.EXT_SOURCE_1.isna()].intersection(rows.index)
    assert len(missing) and all(math.isclose(v, mode, rel_tol=1e-6) for v in rows.EXT_SOURCE_1[missing])
    kinds = dict(table.dtypes)
    assert (kinds["EXT_SOURCE_1"], kinds["FLAG_DOCUMENT_3"], kinds["DAYS_BIRTH"]) == ("float", "tinyint", "smallint")


def test_unknown_features_are_an_error(spark, sf_tiny):
    with pytest.raises(ValueError, match="NO_SUCH"):
        preparation.feature_table_build(spark, sf_tiny, ["AMT_CREDIT", "NO_SUCH"])


def pooled(points):
    """The closest non-decreasing values, by pooling neighbours that fall."""
    blocks = []
    for x in sorted(points):
        blocks.append([sum(points[x]), len(points[x]), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


def test_calibration_equals_pooling_by_hand(spark, sf_tiny):
    rng = random.Random(4)
    points = {}
    for _ in range(400):
        x = rng.randint(0, 80) / 80
        points.setdefault(x, []).append(int(rng.random() < x * x))
    rows = spark.createDataFrame([(x, y) for x, ys in points.items() for y in ys], "score double, TARGET int").repartition(4)
    want, model = pooled(points), fit_calibration(rows)
    asked = spark.createDataFrame([(x,) for x in [*want, -1.0, 2.0]], "score double")
    for r in model.transform(asked).collect():
        assert r.calibrated == pytest.approx(want[min(max(r.score, min(want)), max(want))])
    found = score_calibration(spark, sf_tiny).toPandas().sort_values("score")
    labelled = read_table(spark, sf_tiny, "application_train").filter("EXT_SOURCE_2 IS NOT NULL").toPandas()
    assert found.calibrated.is_monotonic_increasing and found.calibrated.between(0, 1).all()
    assert found[found.SK_ID_CURR.isin(labelled.SK_ID_CURR)].calibrated.mean() == pytest.approx(labelled.TARGET.mean())
