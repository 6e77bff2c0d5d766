"""Incrementally update stored tables with corrections and late-arriving data.

Rerunning a job with the same ``out_dir`` resumes where it stopped and processes new data.
Batch IDs are content hashes, so a batch is treated as new unless its rows are identical.
"""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import is_late_arrival
from freshet.operators.districts import with_report_date
from freshet.operators.labels import DISTRICT_DAY_KEY
from freshet.operators.readings import pack_days
from freshet.plans.inputs import Inputs
from freshet.runtime.output import JobOutput
from freshet.runtime.workspace import materialize, self_contained
from freshet.settings import EVENT_FEATURES
from freshet.sources.tables import read_table
from freshet.stores.daily_rain import DailyRainStore
from freshet.stores.features import FeatureStore
from freshet.stores.labels import LabelStore
from freshet.stores.reports import ReportStore
from freshet.stores.table import StoredTable

# Grace periods before a flood report or a labelled day is considered late.
_REPORT_GRACE_DAYS = 2
_DAY_GRACE_DAYS = 1


@self_contained
def upsert_daily_rain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert sheets, batched by arrival year, into a table with one row per station and day."""
    output = JobOutput(spark, "upsert_daily_rain", out_dir)
    store = DailyRainStore(spark, output.path("daily_rain"))
    for batch_id, sheets_df in _yearly_batches(
        read_table(spark, data_dir, "rain_sheets"), "received_at"
    ):
        store.merge(batch_id, pack_days(sheets_df))
    return store.read()


@self_contained
def upsert_flood_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert flood reports, batched by arrival year, keeping the latest version of each."""
    output = JobOutput(spark, "upsert_flood_reports", out_dir)
    store = ReportStore(spark, output.path("flood_reports"))
    for batch_id, reports_df in _yearly_batches(
        read_table(spark, data_dir, "flood_reports"), "dt_carga"
    ):
        store.merge(batch_id, reports_df)
    return store.read().select(
        "report_id", "dt_ocorrencia", "nm_subprefeitura", "logradouro", "n_versions"
    )


def refresh_labels_late_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store labels from on-time reports, update them with late reports and return the changes.

    The final table matches the labels derived from ``data_dir``. It is fully rebuilt only if the
    sheets, stations, districts or on-time reports have changed since the last run.
    """
    inputs = Inputs(spark, data_dir)
    reports_df = with_report_date(inputs.table("flood_reports"))
    is_late = is_late_arrival(F.col("dt_carga"), F.col("data_obs"), _REPORT_GRACE_DAYS)
    counts_df = inputs.district_matcher().daily_counts(
        reports_df, n_before=F.count_if(~is_late), n_late=F.count_if(is_late)
    )
    counts_df = materialize(counts_df, "report-counts")
    changed_df = counts_df.filter(F.col("n_late") > 0)

    output = JobOutput(spark, "refresh_labels_late_reports", out_dir)
    store = LabelStore(spark, output.path("labels"))
    on_time_df = counts_df.select(
        *DISTRICT_DAY_KEY, F.col("n_before").alias("n_eventos")
    )
    on_time_df = on_time_df.filter(F.col("n_eventos") > 0)
    source_dfs = (
        on_time_df,
        *map(inputs.table, ("rain_sheets", "stations", "districts")),
    )
    base_fingerprint = "-".join(
        _compute_fingerprint(df.drop("obs")) for df in source_dfs
    )
    target_fingerprint = f"{base_fingerprint}-late-{_compute_fingerprint(changed_df)}"
    # The input may revert to an earlier state, so only the last batch identifies the stored data.
    last_batch_id = store.last_batch() or ""
    run_id = uuid.uuid4().hex
    if not last_batch_id.startswith(base_fingerprint):
        readings_df = inputs.placed_readings(spread_out=True, to_label=True)
        store.rebuild(f"{base_fingerprint}-{run_id}", readings_df, on_time_df)
    if not last_batch_id.startswith(target_fingerprint):
        schema = "district_id bigint, data_obs date"
        late_days_table = StoredTable(
            spark, output.path("late_days"), schema, DISTRICT_DAY_KEY
        )
        late_days_table.commit(target_fingerprint, changed_df)
        total_reports = F.col("n_before") + F.col("n_late")
        labels_df = store.read(late_days_table.read()).join(
            counts_df, DISTRICT_DAY_KEY, "left"
        )
        stale_df = labels_df.filter(F.col("n_eventos") != F.zeroifnull(total_reports))
        store.merge(
            f"{target_fingerprint}-{run_id}",
            stale_df,
            counts_df.select(*DISTRICT_DAY_KEY, total_reports.alias("n_eventos")),
        )

    corrected_df = store.read_flood_days(changed_df).join(changed_df, DISTRICT_DAY_KEY)
    return corrected_df.select(
        "sheet_id",
        "data_obs",
        "posto",
        "n_before",
        F.col("n_eventos").alias("n_after"),
        (F.col("n_before") == 0).alias("flag_changed"),
    )


@self_contained
def refresh_features_late_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store features from on-time days, then update them with late-arriving days."""
    days_df = read_table(spark, data_dir, "labelled_days")
    is_late = is_late_arrival(F.col("loaded_at"), F.col("data_obs"), _DAY_GRACE_DAYS)
    output = JobOutput(spark, "refresh_features_late_days", out_dir)
    store = FeatureStore(spark, output.path("features"))
    fingerprints = dict(
        days_df.groupBy(is_late).agg(_fingerprint_expr(days_df.columns)).collect()
    )
    store.merge(f"punctual-{fingerprints.get(False)}", days_df.filter(~is_late))
    store.merge(f"late-{fingerprints.get(True)}", days_df.filter(is_late))
    is_new = (F.col("added_by") == f"late-{fingerprints.get(True)}").alias("is_new")
    return store.read().select("row_id", *EVENT_FEATURES, is_new)


def _yearly_batches(df: DataFrame, arrival_col: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID and DataFrame for each arrival year, reading the source only once."""
    partitioned_df = materialize(
        df.withColumn("year", F.year(arrival_col)), "deliveries", ["year"]
    )
    for year, fingerprint in sorted(
        partitioned_df.groupBy("year").agg(_fingerprint_expr(df.columns)).collect()
    ):
        yield f"{year}-{fingerprint}", partitioned_df.filter(
            F.col("year") == year
        ).drop("year")


def _compute_fingerprint(df: DataFrame) -> str:
    return df.agg(_fingerprint_expr(df.columns)).first()[0]


def _fingerprint_expr(columns: Sequence[str]) -> Column:
    """Build an order-independent aggregate hash that detects changes to any row."""
    # Spark's hash skips nulls, so include null flags to detect a value moving to a null column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
    return F.substring(F.md5(F.concat_ws(" ", F.count("*"), F.sum(row_hash))), 1, 16)
