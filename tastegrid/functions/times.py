"""UTC date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799

ISO_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def is_valid_epoch(epoch_seconds: Column) -> Column:
    """Check that a Unix timestamp falls within the years 1970 to 9999."""
    return epoch_seconds.between(0, MAX_EPOCH_SECONDS)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert a Unix timestamp to a UTC date."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )


def arrival_date() -> Column:
    """Return the UTC date on which an event was first received."""
    return utc_date(F.unix_seconds("arrived_at"))


def min_time_nulls_first(time_col: str) -> Column:
    """Aggregate to the earliest time. Null means no lower bound and sorts before all other values."""
    return F.when(F.every(F.isnotnull(time_col)), F.min(time_col))


def utc_month(epoch_seconds: Column) -> Column:
    """Truncate a Unix timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(epoch_seconds), "month")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits as UTC, returning null for other input."""
    well_formed = text.rlike(ISO_PATTERN) & ~text.startswith("0000")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with no zone suffix, including microseconds only when nonzero."""
    seconds = F.unix_seconds(timestamp)
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    return F.concat(
        utc_date(seconds).cast("string"),
        F.format_string(
            "T%02d:%02d:%02d",
            F.floor(second_of_day / 3600),
            F.floor(second_of_day / 60) % 60,
            second_of_day % 60,
        ),
        F.when(micros > 0, F.format_string(".%06d", micros)).otherwise(""),
    )


def compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.translate(F.substring_index(iso_timestamp(timestamp), ".", 1), "T-:", "_")
