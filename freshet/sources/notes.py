"""Parse hand-written rain scenarios, one per text column: ``Dia 1 - 31,4mm   Dia 1 - 7mm``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import parse_leading_date
from freshet.operators.requests import REQUEST_AMOUNTS
from freshet.sources.landed_files import read_text_files

_ENTRY_PATTERN = r"Dia ([1-4]) - ([0-9]+(?:,[0-9]+)?)mm"


def read_notes(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``.txt`` files in a directory as ``file_name``, ``saved_on`` and ``body``.

    ``saved_on`` is the file name's yyyy-MM-dd prefix, falling back to the modification date.
    """
    saved_on = F.coalesce(
        parse_leading_date(F.col("file_name")), F.col("saved_at").cast("date")
    )
    notes_df = read_text_files(spark, directory, "*.txt")
    return notes_df.select("file_name", saved_on.alias("saved_on"), "body")


def parse_scenarios(notes_df: DataFrame, *keys: str) -> DataFrame:
    """Return one request per note and scenario: ``keys``, ``scenario`` and four daily amounts.

    An entry's position in its line identifies its scenario. Day 1 is today. Missing days are null,
    and duplicate days take the value from the last line they appear on.
    """
    lines_df = notes_df.select(
        *keys, F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    )
    matches = F.regexp_extract_all("line", F.lit(_ENTRY_PATTERN), 0)
    entries_df = lines_df.select(
        *keys, "line_no", F.posexplode(matches).alias("scenario", "entry")
    )
    entries_df = entries_df.withColumns(
        {
            "day": F.regexp_extract("entry", _ENTRY_PATTERN, 1).cast("int"),
            "amount": F.translate(
                F.regexp_extract("entry", _ENTRY_PATTERN, 2), ",", "."
            ).cast("double"),
        }
    )
    return entries_df.groupBy(*keys, "scenario").agg(
        *(
            F.max_by("amount", F.when(F.col("day") == day, F.col("line_no"))).alias(
                name
            )
            for day, name in enumerate(REQUEST_AMOUNTS, start=1)
        )
    )
