from __future__ import annotations

import pyarrow as pa
import pytest

from tillstone.llm.batches import (
    BATCH_BYTES_SETTING,
    kept_while_used,
    map_batches,
    run_task,
)


@pytest.mark.parametrize(("setting", "megabytes"), [(None, 4), ("8m", 8)])
def test_batch_size_uses_default_unless_set_in_session_config(
    spark, setting, megabytes
):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"megabytes": [batch.nbytes >> 20]}) for batch in batches
        )

    session = spark.newSession()
    if setting:
        session.conf.set(BATCH_BYTES_SETTING, setting)
    texts_df = session.range(0, 200, numPartitions=1).selectExpr(
        "repeat('a', 100000) || id AS text"
    )
    assert (
        max(
            row.megabytes
            for row in map_batches(
                texts_df, get_batch_sizes, "megabytes long"
            ).collect()
        )
        == megabytes
    )


def test_worker_cache_evicts_file_after_task_that_does_not_use_it():
    loaded_paths = []
    cached_load = kept_while_used(loaded_paths.append)
    for paths in (["a", "a"], ["a"], ["b"], ["a"]):
        list(run_task(lambda task_paths: map(cached_load, task_paths), paths))
    assert loaded_paths == ["a", "b", "a"]
