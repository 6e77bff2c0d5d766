"""Model persistence. A package bundles a model with the metadata needed to serve it.

Packages are stored as rows in Parquet tables, where the highest ``model_id`` is the current one.
Training and scoring jobs share the ``event_models`` and ``risk_models`` schemas. A forest may span
several rows with the same ``model_id``, each holding a subset of its trees.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freshet.errors import UnusableModelError
from freshet.models.logistic import LogisticModel
from freshet.models.trees import Trees, from_arrow
from freshet.runtime.session import forest_nodes_per_broadcast, create_small_df
from freshet.settings import EVENT_FEATURES, RAIN_MIN_MM, RISK_FEATURES, RISK_LABELS
from freshet.sources.tables import SCHEMAS

EVENT_PACKAGE_SCHEMA = f"{SCHEMAS['event_models']}, n_train bigint"


@dataclass(frozen=True)
class EventPackage:
    """A logistic flood model, its minimum rainfall for scoring, and its training size if known."""

    model: LogisticModel
    model_id: int = 1
    rain_min_mm: float = RAIN_MIN_MM
    n_train: int | None = None

    @property
    def missing_features(self) -> list[str]:
        """Features that the model requires but requests do not provide."""
        return [name for name in self.model.features if name not in EVENT_FEATURES]


@dataclass(frozen=True)
class ForestSlice:
    """A subset of a saved forest: as many trees as fit in one broadcast, and at least one."""

    saved: DataFrame
    n_classes: int
    n_nodes: int

    def load(self) -> Trees:
        """Collect this slice's trees to the driver."""
        return from_arrow(self.saved.toArrow()[0].combine_chunks(), self.n_classes)


@dataclass(frozen=True)
class ForestPackage:
    """A forest with its features and classes, ordered to match the indices used by its nodes."""

    model_id: int
    features: tuple[str, ...]
    classes: tuple[int, ...]
    labels: Mapping[int, str]
    n_trees: int
    slices: tuple[ForestSlice, ...]


def current_saved_at() -> Column:
    """Return a ``saved_at`` column set to the current UTC time."""
    return F.lit(_utc_now().isoformat()).cast("timestamp_ntz").alias("saved_at")


def event_packages_to_df(spark: SparkSession, *packages: EventPackage) -> DataFrame:
    """Convert packages to rows of an ``event_models`` table."""
    rows = [
        (
            package.model_id,
            _utc_now(),
            package.model.features,
            package.model.coefficients,
            package.model.intercept,
            package.rain_min_mm,
            package.n_train,
        )
        for package in packages
    ]
    return create_small_df(spark, rows, EVENT_PACKAGE_SCHEMA)


def build_group_packages_df(models_df: DataFrame) -> DataFrame:
    """Add serving metadata to fitted per-station or per-district models."""
    features = F.lit(list(EVENT_FEATURES))
    rain_threshold = F.lit(RAIN_MIN_MM)
    return models_df.select(
        "*",
        current_saved_at(),
        features.alias("features"),
        rain_threshold.alias("rain_min_mm"),
    )


def build_forest_package_df(
    trees: DataFrame,
    features: Sequence[str],
    classes: Sequence[int],
    labels: Mapping[int, str] | None = None,
    model_id: int = 1,
) -> DataFrame:
    """Convert trained trees to rows of a ``risk_models`` table."""
    class_labels = [labels[class_id] for class_id in classes] if labels else None
    return trees.select(
        F.lit(model_id).cast("long").alias("model_id"),
        current_saved_at(),
        F.lit(list(features)).alias("features"),
        F.lit(list(classes)).cast("array<int>").alias("classes"),
        F.lit(class_labels).cast("array<string>").alias("class_labels"),
        "*",
    )


def load_event_packages(table: DataFrame) -> list[EventPackage]:
    """Load all packages from an ``event_models`` table in ascending ``model_id`` order.

    Each package is only about a dozen numbers, so collecting them is cheap.
    """
    packages = [
        EventPackage(
            LogisticModel(tuple(row.features), tuple(row.coefficients), row.intercept),
            row.model_id,
            row.rain_min_mm,
            row.asDict().get("n_train"),
        )
        for row in table.collect()
    ]
    return sorted(packages, key=lambda package: package.model_id)


def load_usable_event_packages(table: DataFrame) -> list[EventPackage]:
    """Load the packages with no missing features, from oldest to newest."""
    return [
        package
        for package in load_event_packages(table)
        if not package.missing_features
    ]


def load_latest_event_package(table: DataFrame) -> EventPackage | None:
    """Return the package with the highest ``model_id``, usable or not, or None if there is none."""
    return next(
        iter(load_event_packages(table.orderBy(F.desc("model_id")).limit(1))), None
    )


def load_current_event_package(table: DataFrame) -> EventPackage:
    """Load the current package, raising if it is unusable rather than serving an older one."""
    package = load_latest_event_package(table)
    if package is None:
        raise UnusableModelError("no flood model has been saved")
    _require_features(package.model_id, package.missing_features)
    return package


def load_usable_forest_packages(table: DataFrame) -> list[ForestPackage]:
    """Load the ``risk_models`` packages with no missing features, from oldest to newest."""
    usable = [
        metadata
        for metadata in _collect_forest_metadata(table)
        if set(metadata.features) <= set(RISK_FEATURES)
    ]
    return [_load_forest_package(table, metadata) for metadata in usable]


def load_current_forest_package(
    table: DataFrame, known_features: Sequence[str] = RISK_FEATURES
) -> ForestPackage:
    """Load the current forest, raising if it requires features outside ``known_features``."""
    metadata_rows = _collect_forest_metadata(table)
    if not metadata_rows:
        raise UnusableModelError("no forest has been saved")
    metadata = metadata_rows[-1]
    _require_features(
        metadata.model_id,
        [name for name in metadata.features if name not in known_features],
    )
    return _load_forest_package(table, metadata)


def package_status(
    table: DataFrame, kind: str, known_features: Sequence[str]
) -> DataFrame:
    """Return one row per package showing whether it can be served and any missing features."""
    missing_features = F.filter("features", lambda name: ~name.isin(*known_features))
    uses_default_labels = (
        F.col("class_labels").isNull()
        if "class_labels" in table.columns
        else F.lit(False)
    )
    return table.select(
        F.lit(kind).alias("kind"),
        "model_id",
        F.size("features").alias("n_features"),
        F.array_join(missing_features, ",").alias("missing_features"),
        (F.size(missing_features) == 0).alias("usable"),
        (F.col("model_id") == table.select(F.max("model_id")).scalar()).alias(
            "is_current"
        ),
        uses_default_labels.alias("default_labels"),
    ).distinct()


def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None)


def _require_features(model_id: int, missing: Sequence[str]) -> None:
    if missing:
        raise UnusableModelError(
            f"model {model_id} needs features that are not provided: {missing}"
        )


def _collect_forest_metadata(table: DataFrame) -> list[Row]:
    """Collect each package's metadata, tree hashes and node counts, sorted by ``model_id``."""
    trees = table.withColumn("tree", F.explode("trees"))
    tree_sizes = F.collect_list(F.struct(F.xxhash64("tree"), F.size("tree"))).alias(
        "sizes"
    )
    metadata_df = trees.groupBy("model_id", "features", "classes", "class_labels").agg(
        tree_sizes
    )
    return sorted(metadata_df.collect(), key=lambda row: row.model_id)


def _load_forest_package(table: DataFrame, metadata: Row) -> ForestPackage:
    max_nodes = forest_nodes_per_broadcast(table.sparkSession)
    hash_ranges: list[list[int]] = []
    for tree_hash, size in sorted(metadata.sizes):
        if hash_ranges and (
            hash_ranges[-1][2] + size <= max_nodes or hash_ranges[-1][1] == tree_hash
        ):
            hash_ranges[-1][1:] = tree_hash, hash_ranges[-1][2] + size
        else:
            hash_ranges.append([tree_hash, tree_hash, size])
    trees = table.filter(F.col("model_id") == metadata.model_id).select(
        F.explode("trees").alias("tree")
    )
    slices = tuple(
        ForestSlice(
            trees.filter(F.xxhash64("tree").between(low, high)),
            len(metadata.classes),
            n_nodes,
        )
        for low, high, n_nodes in hash_ranges
    )
    has_labels = metadata.class_labels is not None
    labels = (
        dict(zip(metadata.classes, metadata.class_labels))
        if has_labels
        else RISK_LABELS
    )
    features = tuple(metadata.features)
    classes = tuple(metadata.classes)
    return ForestPackage(
        metadata.model_id, features, classes, labels, len(metadata.sizes), slices
    )
