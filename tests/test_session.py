from __future__ import annotations

import time

import pytest

from tallyhouse.folders import Folder, materialize, materialize_all, temporary_scratch
from tallyhouse.session import (
    bind_to_session,
    limit_shuffle_partitions,
    clone_session,
    run_concurrently,
    get_shuffle_partitions,
)
from tests.support import get_query_plan


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext

    def slow_action():
        time.sleep(0.1)
        return "first"

    sc.setLocalProperty("tallyhouse.test", "inherited")
    try:
        results = run_concurrently(
            spark, [slow_action, lambda: sc.getLocalProperty("tallyhouse.test")]
        )
    finally:
        sc.setLocalProperty("tallyhouse.test", None)
    assert results == ["first", "inherited"]


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.1)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed


def test_shuffle_partitions_are_never_increased_and_are_restored_on_error(spark):
    with limit_shuffle_partitions(spark, 1000) as num_partitions:
        assert num_partitions == 8
    with pytest.raises(InterruptedError), limit_shuffle_partitions(spark, 2):
        assert get_shuffle_partitions(spark) == 2
        raise InterruptedError
    assert get_shuffle_partitions(spark) == 8


def test_cloned_session_config_applies_only_to_bound_dataframes(spark):
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    df = spark.range(10).repartition("id")
    assert ", 3)" in get_query_plan(
        bind_to_session(df, cloned_session)
    ) and ", 8)" in get_query_plan(df)


def test_temporary_scratch_deletes_only_files_from_its_own_threads(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with pytest.raises(InterruptedError), temporary_scratch():
        [temp_df] = materialize_all(passing=outer_df)
        files = temp_df.inputFiles()
        raise InterruptedError
    assert not any(Folder(spark, file).exists() for file in files)
    assert outer_df.count() == 3
