"""Retrain the flood model as labelled days arrive and score requests with the latest version.

The trainer and scorer are separate queries that share only the model package table. The scorer
reloads the latest model before each micro-batch, so it picks up new versions without a restart.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.rain import is_rainy
from freshet.models.packages import (
    EventPackage,
    event_packages_to_df,
    load_latest_event_package,
)
from freshet.models.recipes import (
    FLOOD_LABEL,
    fit_flood_logistic,
    build_flood_training_set,
    predict_flood_label,
)
from freshet.models.scoring import with_flood_scores
from freshet.models.store import ModelStore
from freshet.operators.metrics import alarm_counts, with_scores
from freshet.operators.requests import accepted, deduplicate_requests
from freshet.runtime import files
from freshet.stores.features import FeatureStore
from freshet.streaming.feeds import replay_table
from freshet.streaming.job import StreamJob, running, await_queries
from freshet.streaming.requests import start_quarantine

log = logging.getLogger(__name__)

_SCORE_SCHEMA = """
    request_id bigint, posto string, model_id bigint, gated boolean, probability double,
    band string"""


def start_trainer(days: DataFrame, job: StreamJob) -> StreamingQuery:
    """Retrain on the accumulated data and save a new version after each micro-batch with rainy days."""
    feature_store = FeatureStore(job.spark, job.path("features"))
    model_store = ModelStore(job.spark, job.folder)

    def retrain(batch_name: str, batch_df: DataFrame) -> None:
        if model_store.has_run("event_models", batch_name) or batch_df.isEmpty():
            return
        feature_store.merge(batch_name, batch_df)
        dataset, class_counts = build_flood_training_set(
            feature_store.read(), ["row_id"]
        )
        model = fit_flood_logistic(dataset)
        if model is None:
            log.warning(
                "%s: training still lacks a class, so no version is saved", batch_name
            )
            return
        n_train = sum(class_counts["train"].values())
        package = EventPackage(
            model, model_store.next_id("event_models"), n_train=n_train
        )
        confusion_counts = alarm_counts(
            predict_flood_label(model.probability()) == 1, F.col(FLOOD_LABEL) == 1
        )
        holdout_metrics = (
            with_scores(dataset.filter("is_test").agg(*confusion_counts))
            .first()
            .asDict()
        )
        job.report(f"model-{package.model_id}", **class_counts, holdout=holdout_metrics)
        model_store.add(
            "event_models", event_packages_to_df(job.spark, package), batch_name
        )

    return job.merge("trainer", days.filter(is_rainy(F.col("chuva_mm"))), retrain)


def start_scorer(requests: DataFrame, job: StreamJob) -> StreamingQuery:
    """Score each valid request once with the latest model, or only the rainfall gate if none exists."""
    model_store = ModelStore(job.spark, job.folder)
    files.make_folder(job.spark, job.path("scores"))

    def score_batch(batch_name: str, batch_df: DataFrame) -> None:
        package = load_latest_event_package(model_store.read("event_models"))
        model_id = (
            F.lit(package.model_id if package else None).cast("long").alias("model_id")
        )
        scores = with_flood_scores(batch_df, package).select(
            "request_id", "posto", model_id, "gated", "probability", "band"
        )
        job.add_part("scores", batch_name, scores)

    return job.merge("scorer", accepted(deduplicate_requests(requests)), score_batch)


def stream_retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Retrain as labelled days arrive and score requests with the latest model at processing time.

    If ``every`` is set, both queries run concurrently and indefinitely. Otherwise training finishes
    before pending requests are scored. This is not a backtest: historical requests are scored with
    the current model. The output directory is a model store that other jobs can use as ``model_dir``.
    """
    job = StreamJob(spark, "stream_retrain_and_score", out_dir, every)
    requests = replay_table(job, data_dir, "score_requests")
    trainer = start_trainer(replay_table(job, data_dir, "labelled_days"), job)
    with running(trainer):
        if not every:
            trainer.awaitTermination()
        await_queries(
            trainer, start_scorer(requests, job), start_quarantine(requests, job)
        )
    return spark.read.schema(_SCORE_SCHEMA).parquet(job.path("scores")).drop("part")
