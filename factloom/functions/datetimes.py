"""Column expressions for parsing, formatting and validating record datetimes.

Datetimes are stored as strings because precision is significant: `2024` and `2024-01-01` are different keys.
Lexicographic order matches chronological order, so range filters are pushed down to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported precisions, mapped to their prefix length in `YYYY-MM-DD HH:MM:SS`.
PRECISION_LENGTHS = {"year": 4, "month": 7, "day": 10, "minute": 16, "second": 19}

# Supported Unix epoch units, mapped to the number of units per second.
EPOCH_UNITS = {"epoch_s": 1, "epoch_ms": 10**3, "epoch_us": 10**6, "epoch_ns": 10**9}

# Matches the five supported datetime formats, with ASCII digits only.
_DATETIME_PATTERN = (
    r"\A[0-9]{4}(-[0-9]{2}(-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?)?)?\z"
)

_ISO_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(?:(:[0-9]{2})(?:\.[0-9]++)?)?Z?\z"

_VALID_RANGE_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(?!00)[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_well_formed(datetime: Column) -> Column:
    """Check whether the string matches a supported format. Only the format is checked, so `2024-13-45` passes."""
    return datetime.rlike(_DATETIME_PATTERN)


def format_datetime(time: Column, precision: str | None = None) -> Column:
    """Format a year, date, timestamp or string as a record datetime, truncated to `precision` if given.

    `timestamp_ntz` values undergo no time zone conversion; zoned timestamps are formatted in the session time zone.
    """
    text = time.cast("string")
    if precision is None:
        return text
    if precision not in PRECISION_LENGTHS:
        raise ValueError(
            f"precision must be one of {list(PRECISION_LENGTHS)}, not {precision!r}"
        )
    return F.substring(text, 1, PRECISION_LENGTHS[precision])


def normalize_iso_datetime(text: Column) -> Column:
    """Replace an ISO 8601 datetime's `T` with a space and drop fractional seconds and `Z`. Other text is unchanged."""
    return F.regexp_replace(text, _ISO_PATTERN, "$1 $2$3")


def format_epoch(epoch: Column, units_per_second: Column) -> Column:
    """Format an integer Unix time as `YYYY-MM-DD HH:MM:SS` in UTC, plus any fraction without trailing zeros."""
    remainder = F.pmod(epoch, units_per_second)
    seconds = F.call_function("div", epoch - remainder, units_per_second)
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    nanoseconds = F.lpad(
        F.call_function("div", remainder * 10**9, units_per_second).cast("string"),
        9,
        "0",
    )
    formatted = F.concat_ws(
        ".", timestamp, F.when(remainder > 0, F.rtrim(nanoseconds, F.lit("0")))
    )
    # Values far beyond the year 9999 are left as numeric strings, which validation then rejects.
    return F.when((epoch / units_per_second).between(-1e12, 1e12), formatted).otherwise(
        epoch.cast("string")
    )


def parse_source_time(
    time: Column, time_format: str | None = None, precision: str | None = None
) -> Column:
    """Convert a source time column to a record datetime.

    `time_format` is `iso` or a key of `EPOCH_UNITS`. By default, the value is simply cast to a string.
    """
    if time_format in EPOCH_UNITS:
        time = F.coalesce(
            format_epoch(time.try_cast("bigint"), F.lit(EPOCH_UNITS[time_format])),
            time.cast("string"),
        )
    elif time_format not in (None, "iso"):
        raise ValueError(
            f"time_format must be one of {['iso', *EPOCH_UNITS]}, not {time_format!r}"
        )
    return format_datetime(
        normalize_iso_datetime(time.cast("string")) if time_format else time, precision
    )


def infer_precision(datetime: Column) -> Column:
    """Return the name of the datetime's precision, or null if the datetime is malformed."""
    precision_by_length = F.create_map(
        *(
            F.lit(x)
            for name, length in PRECISION_LENGTHS.items()
            for x in (length, name)
        )
    )
    return F.when(is_well_formed(datetime), precision_by_length[F.length(datetime)])


def parse_year(datetime: Column) -> Column:
    """Return the year as an integer if the datetime has year precision, otherwise null."""
    return F.when(datetime.rlike(r"\A[0-9]{4}\z"), datetime.cast("int"))


def to_month_index(datetime: Column) -> Column:
    """Return the number of months since January of year 0 for a valid `YYYY-MM` value, otherwise null."""
    month_index = (
        F.substring(datetime, 1, 4).cast("int") * 12
        + F.substring(datetime, 6, 2).cast("int")
        - 1
    )
    return F.when(datetime.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), month_index)


def format_month_index(month_index: Column) -> Column:
    """Format a month index from `to_month_index` as `YYYY-MM`."""
    year = F.floor(month_index / 12)
    month = F.pmod(month_index, 12) + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def first_second(datetime: Column) -> Column:
    """Return the first second of the period covered by a well-formed datetime."""
    return F.overlay(F.lit("0000-01-01 00:00:00"), datetime, 1)


def last_second(datetime: Column) -> Column:
    """Return the last second of the period covered by a valid calendar datetime."""
    month = F.substring(F.overlay(F.lit("0000-12"), datetime, 1), 1, 7)
    month_end = F.last_day(month.try_cast("date")).cast("string")
    return F.overlay(F.concat(month_end, F.lit(" 23:59:59")), datetime, 1)


def is_real(datetime: Column) -> Column:
    """Check whether the datetime is well formed and valid in the proleptic Gregorian calendar."""
    start = first_second(datetime)
    is_valid_date = F.substring(start, 1, 10).try_cast("date").isNotNull()
    return is_well_formed(datetime) & start.rlike(_VALID_RANGE_PATTERN) & is_valid_date
