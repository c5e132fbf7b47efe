import os

import pytest

from loanlens.plans import histories
from loanlens.plans.reference_sql import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_match, duck


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, keys", [("arrears_migration", ["from_status", "to_status"]),
                                        ("instalment_reconciliation", ["SK_ID_CURR", "SK_ID_PREV"])])
def test_histories_equal_sql(spark, size, name, keys):
    folder = os.path.join(data_root(), size)
    actual = getattr(histories, name)(spark, folder).toPandas()
    assert len(actual) > 5
    assert_match(actual, duck(folder, reference_sql(name)), keys, abs_tol=1e-6)


def test_every_status_of_a_month_moves(spark, tmp_path):
    rows = [(1, -2, "0"), (1, -1, "1"), (1, -1, "C"), (1, 0, "C"), (2, -3, "0"), (2, -1, "1")]
    spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string").write.parquet(
        f"{tmp_path}/bureau_balance.parquet")
    moves = {(r.from_status, r.to_status): (r.n_moves, r.share) for r in histories.arrears_migration(spark, str(tmp_path)).collect()}
    assert moves == {("0", "1"): (1, 0.5), ("0", "C"): (1, 0.5), ("1", "C"): (1, 1.0), ("C", "C"): (1, 1.0)}
