from loanlens.plans.applicants import compare_pairs
from loanlens.sources.schemas import SCHEMAS


def test_pairs_are_joined_without_copies_of_the_applicants(spark, tmp_path):
    """Made-up applicants and one request."""
    rows = {
        "application_train": [{"SK_ID_CURR": 1, "TARGET": 0, "AMT_CREDIT": 5.0}, {"SK_ID_CURR": 2, "TARGET": 1, "AMT_CREDIT": 7.0}],
        "application_test": [{"SK_ID_CURR": 3, "AMT_CREDIT": 9.0}],
        "score_requests": [{"REQUEST_ID": 10, "SK_ID_CURR": 3, "REFERENCE_ID": 2}],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    pairs = compare_pairs(spark, str(tmp_path))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    [found] = pairs.filter("feature = 'AMT_CREDIT'").collect()
    assert tuple(found) == (10, 3, 2, "AMT_CREDIT", 9.0, 7.0, "Refusé")
