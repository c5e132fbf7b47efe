import pytest

from loanlens.sources.storage import same_rows

ROWS = [(1, None, "a"), (1, None, "a"), (2, "x", None), (None, None, None)]


@pytest.mark.parametrize("other, same", [
    (ROWS[::-1], True),
    (ROWS[1:], False),
    ([ROWS[0], ROWS[2], ROWS[2], ROWS[3]], False),
    ([(1, "a", None), *ROWS[1:]], False),
])
def test_tables_are_compared_without_moving_their_rows(spark, other, same):
    a, b = (spark.createDataFrame(rows, "k long, s string, t string") for rows in (ROWS, other))
    compared = same_rows(a, b)
    assert [tuple(r) for r in compared.collect()] == [(len(ROWS), len(other), same)]
    assert "hashpartitioning" not in compared._jdf.queryExecution().toString()


def test_other_types_or_names_are_not_the_same(spark):
    a = spark.createDataFrame([(1,)], "k long")
    assert not same_rows(a, a.selectExpr("CAST(k AS INT) AS k")).first()["same"]
    assert not same_rows(a, a.withColumnRenamed("k", "j")).first()["same"]
    assert same_rows(a.limit(0), a.limit(0)).first()["same"]
