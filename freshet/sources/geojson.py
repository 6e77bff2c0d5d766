"""Parse landed GeoJSON pages whose property names vary between pages.

Properties are parsed as maps because schema inference would sort the names, and the date property
is selected by source order. None of these transformations requires a shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.settings import DATE_PROPERTY_MARKERS, DISTRICT_PROPERTIES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pages(
    pages_df: DataFrame, key: str, date_property: str | None = None
) -> DataFrame:
    """Parse each ``body`` and detect the page's date and district properties.

    Returns ``key, features, n_features, date_column, district_column, status``.
    ``date_property`` takes precedence over other candidates on pages that contain it.
    """
    parsed_df = pages_df.select(
        key, F.transform(_feature_texts(F.col("body")), _parse_feature).alias("raw")
    )
    parsed_df = parsed_df.select(
        key, F.transform("raw", _with_property_map).alias("features")
    )
    property_names = F.transform(
        "features", lambda feature: F.map_keys(feature["properties"])
    )
    with_names_df = parsed_df.withColumn(
        "names", F.array_distinct(F.flatten(F.array_compact(property_names)))
    )
    detected_df = with_names_df.select(
        key,
        "features",
        F.array_size("features").alias("n_features"),
        _date_column(F.col("names"), date_property).alias("date_column"),
        _first_present(F.col("names"), DISTRICT_PROPERTIES).alias("district_column"),
    )
    status = (
        F.when(F.col("n_features").isNull(), "unreadable")
        .when(F.col("n_features") == 0, "empty")
        .when(F.col("date_column").isNull(), "no_date")
        .when(F.col("district_column").isNull(), "no_district")
        .otherwise("ok")
    )
    return detected_df.withColumn("status", status)


def explode_occurrences(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per feature, preserving the page-level columns.

    Adds ``feature_no, feature_id, date_text, district_text`` and, for points, ``x`` and ``y``.
    """
    exploded_df = parsed_df.select(
        "*", F.posexplode("features").alias("feature_no", "feature")
    )
    geometry = F.from_json(
        "feature.geometry",
        "type string, coordinates array<string>",
        _STRICT_JSON_OPTIONS,
    )
    point = F.when(F.col("geometry.type") == "Point", F.col("geometry.coordinates"))
    properties = F.col("feature.properties")
    return (
        exploded_df.withColumn("geometry", geometry)
        .withColumns(
            {
                "feature_id": F.col("feature.id"),
                "date_text": F.try_element_at(properties, F.col("date_column")),
                "district_text": F.try_element_at(properties, F.col("district_column")),
                "x": F.get(point, 0).try_cast("double"),
                "y": F.get(point, 1).try_cast("double"),
            }
        )
        .drop("features", "feature", "geometry")
    )


def _feature_texts(body: Column) -> Column:
    """Return each feature's JSON, or null unless the body is one valid object with a feature array.

    Spark's parser tolerates truncated input and trailing text. To detect both, the body is wrapped
    in an array followed by a sentinel, which must parse as the second element. The sentinel is the
    body's own hash, so the body cannot spoof it.
    """
    sentinel = F.md5(body)
    envelope = F.concat(
        F.lit("["), body, F.lit(',{"features":["'), sentinel, F.lit('"]}]')
    )
    feature_arrays = F.from_json(
        envelope, "array<struct<features:array<string>>>", _STRICT_JSON_OPTIONS
    )["features"]
    validated = F.filter(
        F.array(feature_arrays), lambda arrays: F.get(arrays, 1) == F.array(sentinel)
    )
    return F.get(F.get(validated, 0), 0)


def _parse_feature(feature_text: Column) -> Column:
    # Keep fields as strings for now, so a malformed one does not invalidate its feature or page.
    return F.from_json(
        feature_text,
        "id string, geometry string, properties string",
        _STRICT_JSON_OPTIONS,
    )


def _with_property_map(feature: Column) -> Column:
    properties = F.from_json(
        feature["properties"], "map<string,string>", _STRICT_JSON_OPTIONS
    )
    return feature.withField("properties", properties)


def _date_column(names: Column, preferred: str | None) -> Column:
    def is_date_property(name: Column) -> Column:
        return reduce(
            or_, (F.upper(name).contains(marker) for marker in DATE_PROPERTY_MARKERS)
        )

    first_match = F.get(F.filter(names, is_date_property), 0)
    return (
        F.coalesce(_first_present(names, (preferred,)), first_match)
        if preferred
        else first_match
    )


def _first_present(names: Column, candidates: tuple[str, ...]) -> Column:
    return F.coalesce(
        *(F.when(F.array_contains(names, name), name) for name in candidates)
    )
