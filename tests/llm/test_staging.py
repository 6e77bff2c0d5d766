"""Test cleanup of staging tables in the shared directory."""

from pathlib import Path

import pytest

from freshet.llm.staging import Staged, stage_with_cleanup, stage_result
from freshet.runtime.workspace import shared_folder
from tests.building import collect_sorted


@pytest.fixture
def new_tables(spark):
    """Return a function listing name prefixes of the tables this test created that still exist."""
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing = set(shared_dir.glob("freshet/*"))
    return lambda: sorted(
        x.name.rsplit("-", 1)[0] for x in set(shared_dir.glob("freshet/*")) - existing
    )


def test_nested_operators_retain_only_input_and_final_result(spark, new_tables):
    @stage_result("doubled")
    def double_ids(df):
        return Staged(df, "step").rows.selectExpr("2 * id AS id")

    input_df = Staged(spark.range(3), "given").rows
    result = stage_with_cleanup(lambda: double_ids(double_ids(input_df)), "result")
    assert collect_sorted(result.rows) == [(0,), (4,), (8,)]
    assert new_tables() == ["given", "result"]


def test_cleans_up_staging_tables_on_failure(spark, new_tables):
    def fail():
        Staged(spark.range(3), "step")
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        stage_with_cleanup(fail, "result")
    assert new_tables() == []
