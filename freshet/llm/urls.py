"""Extract URL components without decoding or validating them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.llm.expressions import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if absent.

    The host is the text after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or an empty string if absent."""
    return _extract_url_part(url, 2)


def extract_query(url: Column) -> Column:
    """Return the query (after the path's ``?``, up to ``#``), or an empty string if absent."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
