from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tillstone.settings import CHECKPOINT_DIR
from tillstone.sources.location import Journal, Location
from tillstone.sources.scratch import materialize_with_metrics, create_scratch_folder


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    return session


def test_materialize_writes_to_configured_checkpoint_dir(session, tmp_path):
    materialized_df, metrics = materialize_with_metrics(
        session.range(3), total="sum(id)"
    )
    assert metrics == {"total": 3}
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_folder_cleanup_deletes_only_its_own_files(session, tmp_path):
    (tmp_path / "someone else's").touch()
    with create_scratch_folder(session, "test") as folder:
        (folder / "note.json").write_json({})
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path / "journal")))
    assert journal.latest() is None
    for sequence_number in range(1, 19):
        assert journal.add({"n": sequence_number}) == sequence_number
        assert journal.latest() == {"n": sequence_number}
