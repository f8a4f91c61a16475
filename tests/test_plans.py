"""Physical plans: no Python evaluation, column pruning at the scan, partial aggregation."""

from rateflow.plans import exploration, modelling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_model_scoring(spark, sf001):
    for df in (modelling.model_leaderboard(spark, sf001), modelling.sweep_joint_lambda(spark, sf001),
               exploration.genre_tag_counts(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(exploration.ratings_by_rating_year(spark, sf001))
    assert "ReadSchema: struct<ts:bigint>" in plan


def test_aggregation_is_partial_before_shuffle(spark, sf001):
    plan = _plan(exploration.most_rated_items(spark, sf001))
    assert "partial_count" in plan


def test_split_labels_rows_without_moving_them(spark, sf001):
    plan = _plan(modelling.stratified_split(spark, sf001))
    assert "Exchange" not in plan and "Window" not in plan


def test_ratings_are_aggregated_before_joins(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (exploration.items_of_year_sample, exploration.orphan_item_ratings, exploration.ratings_by_release_year):
            below_join = _plan(job(spark, sf001)).split("SortMergeJoin", 1)[1]
            assert "partial_" in below_join, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_leaderboard_attaches_each_key_once(spark, sf001):
    # Seven terms share four keys (item, user, week, genre): one join per key.
    plan = _plan(modelling.model_leaderboard(spark, sf001))
    assert plan.count("BroadcastHashJoin") + plan.count("SortMergeJoin") == 4
