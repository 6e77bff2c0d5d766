import pytest

from freshet.llm.staging import BROADCAST_ROWS_SETTING
from freshet.llm.tables import read_table
from freshet.runtime.session import JOIN_ROWS_SETTING


@pytest.fixture
def plans_for_large_data(configure):
    """Force large-corpus query plans: disable broadcasting of staged tables and salt repeated keys."""
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(JOIN_ROWS_SETTING, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir) -> dict[int, str]:
    return dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
