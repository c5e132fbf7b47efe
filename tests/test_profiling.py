import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators.distribution import class_density, pearson_pairs
from loanlens.operators.profile import category_frequency, describe_numeric
from loanlens.plans import profiling as pr
from loanlens.plans.reference_sql import reference_sql
from tests.oracle import assert_match, duck


def test_box_stats_match_sql(spark, sf_small):
    actual = pr.box_stats(spark, sf_small).toPandas()
    expected = duck(sf_small, reference_sql("box_stats"))
    assert_match(actual, expected, ["column_name", "TARGET"])


def test_describe_numeric_quantiles_match_duckdb(spark, sf_small):
    actual = pr.describe_numeric(spark, sf_small).toPandas().set_index(["table_name", "column_name"])
    con = duckdb.connect()
    for (table, column), row in actual.iterrows():
        n, mean, std, lo, p25, p50, p75, hi = con.execute(
            f"SELECT count({column}), avg({column}), stddev_samp({column}), min({column}), "
            f"quantile_cont({column}, 0.25), quantile_cont({column}, 0.5), quantile_cont({column}, 0.75), "
            f"max({column}) FROM '{sf_small}/{table}.parquet'"
        ).fetchone()
        assert row["n"] == n
        for got, want in [(row["p25"], p25), (row["p50"], p50), (row["p75"], p75), (row["min"], lo),
                          (row["max"], hi), (row["mean"], mean)]:
            if want is None:
                assert got != got or got is None
            else:
                assert got == pytest.approx(want, rel=1e-9, abs=1e-9), (table, column)


def test_exact_quantiles_small(spark):
    from loanlens.operators.ordered import exact_quantiles, pivot_quantiles

    df = spark.createDataFrame([("a", float(v)) for v in [1, 1, 3, 3]] + [("b", 5.0), ("c", None)],
                               "g string, v double")
    q = pivot_quantiles(exact_quantiles(df, ["g"], "v", [0.25, 0.5]), ["g"], {0.25: "p25", 0.5: "p50"})
    got = {r["g"]: (r["p25"], r["p50"]) for r in q.collect()}
    assert got == {"a": (1.0, 2.0), "b": (5.0, 5.0)}


def test_missing_and_repeats_on_odd_tables(spark, odd_dir):
    summary = {r["table_name"]: r for r in pr.missing_summary(spark, odd_dir).collect()}
    repeats = {r["table_name"]: r for r in pr.duplicate_rows(spark, odd_dir).collect()}
    con = duckdb.connect()
    for table in summary:
        path = f"{odd_dir}/{table}.parquet"
        n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchone()[0]
        assert repeats[table]["n_repeated"] == n - distinct
        cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        nulls = sum(con.execute(f'SELECT count(*) - count("{c}") FROM \'{path}\'').fetchone()[0] for c in cols)
        assert summary[table]["n_missing_cells"] == nulls
        assert summary[table]["n_cells"] == n * len(cols)


def test_pearson_constant_pair_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0)], "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): (r["n_pairs"], r["corr"]) for r in pearson_pairs(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == 2 and got[("a", "b")][1] == pytest.approx(1.0)
    assert got[("a", "c")] == (3, None)


def test_pearson_pairs_match_pandas_with_gaps_and_far_offsets(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + [0, 1e6, -50, 3]
    table = pd.DataFrame(x, columns=list("abcd")).mask(rng.random((400, 4)) < 0.3)
    rows = [tuple(None if v != v else float(v) for v in r) for r in table.to_numpy()]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    got = pearson_pairs(df, list("abcd")).collect()
    assert [(r.column_a, r.column_b) for r in sorted(got, key=lambda r: (r.column_b, r.column_a))] == [
        ("a", "b"), ("a", "c"), ("b", "c"), ("a", "d"), ("b", "d"), ("c", "d")]
    for r in got:
        pair = table[[r.column_a, r.column_b]].dropna()
        assert r.n_pairs == len(pair) and r.corr == pytest.approx(pair.corr().iloc[0, 1], rel=1e-9)


def test_pearson_pairs_of_an_empty_table(spark):
    got = pearson_pairs(spark.createDataFrame([], "a double, b int"), ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", 0, None)]


def test_quartiles_of_long_columns_are_exact(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"wide": rng.normal(size=40_001) ** 3, "tied": rng.integers(0, 7, 40_001).astype(float),
                          "steps": np.where(rng.random(40_001) < 0.25, 0.0, rng.random(40_001) + 5)})
    got = {r.column_name: r for r in describe_numeric({"t": spark.createDataFrame(table).repartition(6)}).collect()}
    for name, values in table.items():
        r = got[name]
        assert [r.p25, r.p50, r.p75] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12)
        assert (r.n, r.min, r.max) == (40_001, values.min(), values.max())


def test_values_seen_once_are_ranked_over_many_tasks(spark):
    df = spark.range(30_000).select(F.format_string("v%05d", "id").alias("c")).union(spark.createDataFrame([("v00007",)], "c string"))
    got = category_frequency({"t": df}).select("value", "rank").toPandas().set_index("value")["rank"]
    assert got["v00007"] == 1 and got["v00000"] == 2 and got["v00008"] == 9 and got["v29999"] == 30_000
    assert got.is_unique


def _text_columns(con, path):
    return [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall() if r[1] == "VARCHAR"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_text_profiles_match_duckdb(spark, folder, request):
    d = request.getfixturevalue(folder)
    cat = {(r.table_name, r.column_name): r for r in pr.describe_categorical(spark, d).collect()}
    freq = {(r.table_name, r.column_name, r.value): r for r in pr.category_frequency(spark, d).collect()}
    dist = {(r.table_name, r.column_name): r for r in pr.distinct_values(spark, d).collect()}
    miss = {(r.table_name, r.column_name): r for r in pr.missing_by_column(spark, d).collect()}
    con = duckdb.connect()
    for table in ["application_train", "bureau", "previous_application", "score_requests"]:
        path = f"{d}/{table}.parquet"
        total = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        for c in _text_columns(con, path):
            rows = con.execute(
                f'SELECT "{c}", count(*) FROM \'{path}\' WHERE "{c}" IS NOT NULL GROUP BY 1 '
                f'ORDER BY 2 DESC, encode("{c}")').fetchall()
            n = sum(k for _, k in rows)
            r = cat[(table, c)]
            assert (r.n, r.n_distinct) == (n, len(rows))
            assert (r.top, r.freq) == ((rows[0][0], rows[0][1]) if rows else (None, 0))
            if c != "PAYLOAD":
                for rank, (v, k) in enumerate(rows, start=1):
                    f = freq[(table, c, v)]
                    assert (f.n_rows, f.rank) == (k, rank)
                    assert f.pct == pytest.approx(100.0 * k / n)
                nulls = con.execute(f'SELECT count(*) - count("{c}") FROM \'{path}\'').fetchone()[0]
                dv = dist[(table, c)]
                assert list(dv.distinct_values) == sorted((v for v, _ in rows), key=lambda s: s.encode())
                assert dv.n_distinct == len(rows) + (1 if nulls else 0)
                if nulls:
                    assert miss[(table, c)].n_missing == nulls
                    assert miss[(table, c)].pct_missing == pytest.approx(100.0 * nulls / total)


def test_density_counts_values_at_any_distance(spark):
    values = np.array([0.0] * 60 + [1.0] * 20 + [40.0])
    df = spark.createDataFrame([(1, float(v)) for v in values], "TARGET int, v double")
    rows = sorted(class_density(df, ["v"]).collect(), key=lambda r: r.point_index)
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(-3 * h, 40 + 3 * h, 200)
    want = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert [r.point_index for r in rows] == list(range(200))
    assert np.allclose([r.x for r in rows], x) and np.allclose([r.density for r in rows], want, rtol=1e-6, atol=0)
