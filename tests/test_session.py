"""Partition sizing, the ALS block setting and concurrent grid fitting."""

from __future__ import annotations

import pytest

from affinity.session import TARGET_PARTITION_BYTES, scale_conf


def test_largest_shuffle_sets_the_partition_count():
    tib = 1024 ** 4
    conf = scale_conf(10 * tib, 4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 10 * tib // TARGET_PARTITION_BYTES
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(TARGET_PARTITION_BYTES)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_small_shuffles_still_give_every_core_work():
    assert scale_conf(0, 8)["spark.sql.shuffle.partitions"] == "24"
    assert scale_conf(TARGET_PARTITION_BYTES + 1, 1)["spark.sql.shuffle.partitions"] == "3"
    assert scale_conf(100 * TARGET_PARTITION_BYTES + 1, 1)["spark.sql.shuffle.partitions"] == "101"


def test_factor_models_use_every_core():
    assert scale_conf(0, 4000)["spark.affinity.als.blocks"] == "4000"
    assert scale_conf(0, 4)["spark.affinity.als.blocks"] == "10"


def test_rejects_nonsense():
    with pytest.raises(ValueError):
        scale_conf(1, 0)


def test_als_block_count_from_the_session(spark):
    from affinity.operators import factors as FX
    assert FX.estimator(4, 1, 0.1).getNumUserBlocks() == 10
    spark.conf.set(FX.ALS_BLOCKS_CONF, "32")
    try:
        als = FX.estimator(4, 1, 0.1)
        assert (als.getNumUserBlocks(), als.getNumItemBlocks()) == (32, 32)
        assert FX.estimator(4, 1, 0.1, blocks=6).getNumItemBlocks() == 6
    finally:
        spark.conf.unset(FX.ALS_BLOCKS_CONF)


def test_grid_fits_in_threads_use_the_configured_block_count(spark):
    from affinity.operators import factors as FX
    rows = spark.createDataFrame([(u, i, float((u * i) % 5 + 1)) for u in range(30) for i in range(20)],
                                 "user int, item int, rating double")
    spark.conf.set(FX.ALS_BLOCKS_CONF, "3")
    try:
        _, _, model = FX.grid_search(rows, rows, FX.grid((2,), (2,), (0.1, 0.2)), parallelism=2)
    finally:
        spark.conf.unset(FX.ALS_BLOCKS_CONF)
    assert model.userFactors.rdd.getNumPartitions() == 3


def test_grid_with_empty_validation_keeps_the_first_point(spark):
    from affinity.operators import factors as FX
    rows = spark.createDataFrame([(u, i, float((u + i) % 5 + 1)) for u in range(10) for i in range(8)],
                                 "user int, item int, rating double")
    points = FX.grid((2, 3), (2,), (0.1,))
    results, best, model = FX.grid_search(rows, rows.limit(0), points, parallelism=2)
    assert [e for _, e in results] == [None, None]
    assert best == 0 and model.rank == 2


def test_every_iteration_lets_go_of_its_shuffle_files(spark):
    from affinity.operators import factors as FX
    assert FX.estimator(4, 10, 0.1).getCheckpointInterval() == 1
