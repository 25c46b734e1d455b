"""Session sizing and working folders."""

from contrail.session import cluster_conf, new_work_path, path_exists


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 << 20)
    big = cluster_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    mid = cluster_conf(1 << 40)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert mid["spark.sql.adaptive.enabled"] == "true"


def test_work_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(root) and not path_exists(spark, a)
