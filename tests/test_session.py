"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from reelpulse.session import checkpoint_root, work_dir
from reelpulse.tables import spread


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_spread_only_splits_small_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(one).collect()) == list(range(100))


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from reelpulse.__main__ import main

    out = str(tmp_path / "out")
    main(["catalog.catalog_cleaning_counts", sf0001, out])
    row = spark.read.parquet(out).first()
    assert row.n_raw >= row.n_clean
