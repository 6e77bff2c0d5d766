"""Date expressions for dirty input. Invalid dates become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.settings import FIRST_YEAR, LAST_YEAR, MONTH_NAMES

_YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}"


def month_start(year: Column, month_name: Column) -> Column:
    """Return the first day of the month, or null if the year or month name is invalid."""
    month = F.array_position(F.lit(list(MONTH_NAMES)), month_name).cast("int")
    is_valid = year.between(FIRST_YEAR, LAST_YEAR) & (month > 0)
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))


def parse_leading_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd or dd/MM/yyyy date without time zone conversion."""
    reordered = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    iso_date = F.when(text.rlike(_YEAR_FIRST_PATTERN), text.substr(1, 10)).when(
        text.rlike(_DAY_FIRST_PATTERN), reordered
    )
    return iso_date.try_cast("date")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return year, month, day and weekday (Monday is 0) columns, keyed by feature name."""
    return {
        "ano": F.year(date),
        "mes": F.month(date),
        "dia": F.dayofmonth(date),
        "dia_semana": F.weekday(date),
    }


def is_late_arrival(loaded_at: Column, event_date: Column, grace_days: int) -> Column:
    """Return true if a row was loaded more than ``grace_days`` calendar days after its event date."""
    return F.datediff(loaded_at.cast("date"), event_date) > grace_days
