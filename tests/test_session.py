from cellar.session import RECOMMENDED_CONF, ensure_checkpoint_dir, new_work_path, work_root


def test_work_paths_are_fresh_and_under_the_work_folder(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_work_path(spark, "t"), new_work_path(spark, "t")
    assert a != b and a.startswith(root + "/cellar/t-") and b.startswith(root + "/cellar/t-")


def test_checkpoints_are_usable(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(10).checkpoint().count() == 10


def test_recommended_settings_keep_the_web_ui_off():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
