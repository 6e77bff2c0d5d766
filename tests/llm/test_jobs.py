"""Test jobs end to end, against their reference SQL and through the CLI."""

import pytest

from freshet import cli
from freshet.llm import jobs, jobs_sql
from freshet.llm.staging import BROADCAST_ROWS_SETTING
from freshet.runtime.session import create_small_df
from tests.building import read_output_rows
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    jobs.repeated_bytes: jobs_sql.REPEATED_BYTES_SQL,
    jobs.duplicate_components: jobs_sql.DUPLICATE_COMPONENTS_SQL,
    jobs.archived_pages: jobs_sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_without_broadcast(spark, small_dir, configure, job):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(job(spark, small_dir), REFERENCE_SQL[job], small_dir)


def test_cli_classifies_urls_using_labels_table(spark, small_dir, tmp_path):
    labels_dir = str(tmp_path / "labels")
    output_dir = tmp_path / "verdicts"
    labels = create_small_df(
        spark, [("x://a.test/", "block")], "url string, verdict string"
    )
    labels.write.parquet(labels_dir)
    args = [
        "url_verdicts",
        small_dir,
        "--labels-dir",
        labels_dir,
        "--save",
        str(output_dir),
    ]
    assert cli.main([*args, "--show", "0"], modules=[jobs]) == 0
    assert {(None, "block"), ("org/", "allow")} < set(
        read_output_rows(output_dir, "rule", "verdict")
    )
