"""The load log tracks committed loads and current parts without scanning its full history."""

import pytest

from lexmill.sources.filesystem import Location
from lexmill.sources.load_log import LoadLog
from tests.support import failing_call


def test_reopened_log_restores_state_after_each_commit(spark, tmp_path):
    for num_loads in range(10):
        log = LoadLog(spark, str(tmp_path))
        assert (log.loads, log.parts) == (
            num_loads,
            [f"part {num_loads - 1}"] if num_loads else [],
        )
        assert [log.has(f"a/b {i}") for i in range(num_loads + 1)] == [
            True
        ] * num_loads + [False]
        log.commit(f"a/b {num_loads}", [f"part {num_loads}"])
    assert list(log.superseded_parts()) == [f"part {i}" for i in range(9)]


def test_opening_long_history_uses_few_file_operations(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    for load_id in range(100):
        log.commit(str(load_id), [])
    with failing_call(Location, "names"), failing_call(Location, "exists", after=20):
        reopened = LoadLog(spark, str(tmp_path))
    with failing_call(Location, "read_json", after=1):
        assert reopened.loads == 100 and reopened.has("3") and not reopened.has("100")


def test_load_with_failed_commit_is_not_recorded(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    for _ in range(2):
        with failing_call(Location, "rename"), pytest.raises(OSError):
            log.commit("stopped", ["lost"])
    LoadLog(spark, str(tmp_path)).commit("next", ["kept"])
    reopened = LoadLog(spark, str(tmp_path))
    assert (
        reopened.has("next")
        and not reopened.has("stopped")
        and reopened.parts == ["kept"]
    )


@pytest.mark.parametrize(
    "names", [["000000000001.json", "000000000003.json"], ["0001-unknown"]]
)
def test_rejects_history_with_missing_commit(spark, tmp_path, names):
    for name in names:
        Location(spark, f"{tmp_path}/commits/{name}").touch()
    with pytest.raises(RuntimeError, match="lacks commit"):
        LoadLog(spark, str(tmp_path))
