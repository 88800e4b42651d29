from shelftally.operators.joins import split_by_bloom_filter
from tests.support.compare import assert_same_rows, to_tuples


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark):
    df = spark.range(2_000).selectExpr("nullif(id % 500, 7) AS key", "id")
    keys_df = spark.createDataFrame([(3,), (3,), (None,), (900,)], "key bigint")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert {key for key, _ in to_tuples(candidates_df)} == {3, None}
    assert not {key for key, _ in to_tuples(unmatched_df)} & {3, None}
    assert_same_rows(candidates_df.union(unmatched_df), df)
