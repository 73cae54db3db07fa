"""Checkpoint folder selection and recommended settings."""

from faultline.session import RECOMMENDED_SQL_CONF, apply_recommended_conf, ensure_checkpoint_dir, materialize


def test_configured_checkpoint_folder_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert before
    assert ensure_checkpoint_dir(spark) == before


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id % 3 AS k").groupBy("k").count()
    out = materialize(df)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(r["count"] for r in out.collect()) == [3, 3, 4]


def test_recommended_settings_do_not_override_the_session(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(key, "2MB")
    try:
        apply_recommended_conf(spark)
        assert spark.conf.get(key) == "2MB"
    finally:
        spark.conf.unset(key)
    apply_recommended_conf(spark)
    assert spark.conf.get(key) == RECOMMENDED_SQL_CONF[key]
