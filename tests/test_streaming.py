"""Streaming jobs match the batch result regardless of arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from freshet.models.packages import load_event_packages
from freshet.models.scoring import with_flood_scores
from freshet.models.store import ModelStore
from freshet.plans import ingest_sql
from freshet.plans.inputs import Inputs
from freshet.streaming import (
    floods,
    floods_sql,
    rain,
    rain_sql,
    requests,
    requests_sql,
    retraining,
)
from freshet.streaming.feeds import ARRIVAL_COLUMNS
from tests.awkward import edge_case_tables
from tests.building import make_arrow_table, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopping_at_commit

REFERENCE_SQL = {
    rain.stream_daily_rain: ingest_sql.DAILY_RAIN,
    rain.stream_station_state: rain_sql.STATION_STATES,
    floods.stream_district_daily_events: floods_sql.REVISED_DAY_COUNTS,
    floods.stream_flood_labels: floods_sql.STATION_LABELS,
    requests.stream_event_scores: requests_sql.REQUEST_SCORES,
    requests.stream_hourly_request_risk: requests_sql.HOURLY_REQUESTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_handles_out_of_order_input_across_restart(spark, tmp_path, job):
    tables = edge_case_tables()
    streaming_tables = {name: tables.pop(name) for name in ARRIVAL_COLUMNS}
    data_dir = write_tables(tmp_path, **tables)
    for name, rows in streaming_tables.items():
        random.Random(4).shuffle(rows)
        (tmp_path / f"{name}.parquet").mkdir()

    for file_index in (0, 1):
        for name, rows in streaming_tables.items():
            path = tmp_path / f"{name}.parquet" / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(name, rows[file_index::2]), path)
        result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result_df, REFERENCE_SQL[job], data_dir)


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (rain.stream_station_state, 4),
        (floods.stream_district_daily_events, 4),
        (floods.stream_flood_labels, 4),
        (requests.stream_hourly_request_risk, 2),
    ],
)
def test_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path, job, commit):
    with stopping_at_commit(commit), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), REFERENCE_SQL[job], awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (rain.stream_station_state, 4),
        (floods.stream_district_daily_events, 4),
        (requests.stream_hourly_request_risk, 2),
    ],
)
def test_recovers_from_failure_between_last_write_and_checkpoint(
    spark, awkward_dir, tmp_path, job, commit
):
    with stopping_at_commit(commit, marked=True), pytest.raises(
        StreamingQueryException
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), REFERENCE_SQL[job], awkward_dir
    )


def test_rain_stream_quarantines_across_micro_batches_and_cleans_up(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    rain.stream_daily_rain(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(quarantine_df, ingest_sql.DROPPED_CELLS, awkward_dir)
    assert len(list(tmp_path.glob("checkpoints/daily_rain/commits/[0-9]"))) == 3
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_retrains_on_new_files_and_scores_new_requests_with_new_model(
    spark, small_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    for period in (0, 1):
        for name in ("labelled_days", "score_requests"):
            rows = pq.read_table(f"{small_dir}/{name}.parquet").sort_by(
                ARRIVAL_COLUMNS[name]
            )
            rows_per_file = (len(rows) + 1) // 2
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                rows.slice(period * rows_per_file, rows_per_file),
                table_dir / f"{period}.parquet",
            )
        with stopping_at_commit(1, marked=True), pytest.raises(StreamingQueryException):
            retraining.stream_retrain_and_score(spark, str(tmp_path), out_dir)
        scores_df = retraining.stream_retrain_and_score(spark, str(tmp_path), out_dir)

    model_v1, model_v2 = load_event_packages(
        ModelStore(spark, out_dir).read("event_models")
    )
    assert (model_v1.model_id, model_v2.model_id) == (
        1,
        2,
    ) and model_v1.n_train < model_v2.n_train

    requests_df = Inputs(spark, small_dir).accepted_requests()
    first_file_df = spark.read.parquet(
        str(tmp_path / "score_requests.parquet" / "0.parquet")
    )
    early_df, late_df = (
        requests_df.join(first_file_df, "request_id", how)
        for how in ("left_semi", "left_anti")
    )
    early_df = with_flood_scores(early_df, model_v1).withColumn(
        "model_id", F.lit(1).cast("long")
    )
    late_df = with_flood_scores(late_df, model_v2).withColumn("model_id", F.lit(2))
    assert_same_rows(scores_df, early_df.union(late_df).select(scores_df.columns))
