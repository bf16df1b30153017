"""Column expressions for parsing mixed-format dates and formatting dates and timestamps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(1[0-2]|0?[1-9])"
_DAY = r"([12]\d|3[01]|0?[1-9])"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME = rf"T{_CLOCK}\.\d{{3}}"

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_MONTH_ABBREVIATIONS = [name[:3] for name in _MONTH_NAMES]


class DateFormat(NamedTuple):
    """A date format, defined by its component order and a regex matching the entire string."""

    reading: str
    pattern: str
    names_month: bool = False

    def year_first(self, text: Column) -> Column:
        """Rewrite a string in this format as year-month-day, or return null if it doesn't match."""
        groups = [self.reading.index(part) + 1 for part in "ymd"]
        if self.names_month:
            year, month_name, day = (
                F.regexp_extract(text, self.pattern, group) for group in groups
            )
            month = F.find_in_set(
                F.lower(month_name.substr(1, 3)), F.lit(",".join(_MONTH_ABBREVIATIONS))
            )
            reordered = F.concat_ws("-", year, month, day)
        elif self == ISO:
            reordered = text
        else:
            reordered = F.regexp_replace(
                text, self.pattern, "${}-${}-${}".format(*groups)
            )
        return F.when(text.rlike(self.pattern), reordered)


ISO = DateFormat("ymd", rf"\A{_YEAR}-{_MONTH}-{_DAY}(?:{_TIME})?\z")
MONTH_SLASH_DAY = DateFormat("mdy", rf"\A{_MONTH}/{_DAY}/{_YEAR}\z")
DAY_SLASH_MONTH = DateFormat("dmy", rf"\A{_DAY}/{_MONTH}/{_YEAR}\z")
MONTH_DASH_DAY = DateFormat("mdy", rf"\A{_MONTH}-{_DAY}-{_YEAR}\z")
DAY_DASH_MONTH = DateFormat("dmy", rf"\A{_DAY}-{_MONTH}-{_YEAR}\z")

# Formats in priority order. The order decides how ambiguous dates such as 04/03/2023 are parsed.
MONTH_FIRST = (ISO, MONTH_SLASH_DAY, DAY_SLASH_MONTH, MONTH_DASH_DAY, DAY_DASH_MONTH)
DAY_FIRST_SLASHES = (
    ISO,
    DAY_SLASH_MONTH,
    MONTH_SLASH_DAY,
    MONTH_DASH_DAY,
    DAY_DASH_MONTH,
)
DAY_FIRST_DASHES = (
    ISO,
    MONTH_SLASH_DAY,
    DAY_SLASH_MONTH,
    DAY_DASH_MONTH,
    MONTH_DASH_DAY,
)

# Opt-in formats: 2023/03/01, 2023-03-02 10:00:00, 20230303, March 4, 2023, 5 Mar 2023.
EXTRA_DATE_FORMATS = (
    DateFormat("ymd", rf"\A{_YEAR}/{_MONTH}/{_DAY}\z"),
    DateFormat("ymd", rf"\A{_YEAR}-{_MONTH}-{_DAY} {_CLOCK}\z"),
    DateFormat("ymd", rf"\A{_YEAR}(\d\d)(\d\d)\z"),
    DateFormat(
        "mdy", rf"(?i)\A({'|'.join(_MONTH_NAMES)}) {_DAY}, {_YEAR}\z", names_month=True
    ),
    DateFormat(
        "dmy",
        rf"(?i)\A{_DAY} ({'|'.join(_MONTH_ABBREVIATIONS)}) {_YEAR}\z",
        names_month=True,
    ),
)


def parse_date(text: Column, formats: Sequence[DateFormat] = MONTH_FIRST) -> Column:
    """Parse a date string using the first matching format, returning null if it is invalid.

    Two formats match the same string only if the day and month are both at most 12, in which case
    both dates are valid. The format can therefore be selected by regex and each value cast once,
    instead of raising and catching a parse error per format.
    """
    return F.coalesce(*(fmt.year_first(text) for fmt in formats)).try_cast("date")


def detect_date_order(
    text: Column, formats: Sequence[DateFormat] = MONTH_FIRST
) -> Column:
    """Return the component order used by ``parse_date``: ``ymd``, ``mdy``, ``dmy`` or null."""
    date_orders = (F.when(text.rlike(fmt.pattern), fmt.reading) for fmt in formats)
    return F.when(parse_date(text, formats).isNotNull(), F.coalesce(*date_orders))


def parse_service_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of an API timestamp, returning null if it is invalid."""
    has_date_prefix = text.rlike(rf"\A{_YEAR}-\d\d-\d\d")
    return F.when(has_date_prefix, F.substring(text, 1, 10)).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, which is a cheaper grouping key than a formatted string."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def format_batch_timestamp(timestamp: Column) -> Column:
    """Format a wall-clock timestamp as ``yyyyMMdd_HHmmss``, regardless of the session time zone.

    Avoids ``date_format``, which would shift times that fall in a daylight saving time gap.
    """
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
