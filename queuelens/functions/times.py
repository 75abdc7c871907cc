"""Timestamp parsing, arithmetic and formatting.

Timestamps are TIMESTAMP_NTZ values in UTC. To stay independent of the session time zone, this module
avoids `date_format`, `date_trunc` and `timestampdiff`: they first cast to a time-zone-aware timestamp,
which shifts values that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName, as_column

# In reports, "PST" is a fixed UTC-8 offset with no daylight-saving adjustment.
PST_OFFSET = "INTERVAL 8 HOURS"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The ISO 8601 format written by collectors: date, time, up to six fractional digits, optional UTC offset.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5][0-9]"
INSTANT_PATTERN = rf"\A({DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:Z|[+-]{HOUR_MINUTE_PATTERN})?\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp, or null if invalid. Assumes UTC if there is no offset."""
    local_time = F.regexp_extract(text, INSTANT_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(has_offset, local_time - offset).otherwise(local_time)


def to_pst(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp) - F.expr(PST_OFFSET)


def pst_date(timestamp: ColumnOrName) -> Column:
    return to_pst(timestamp).cast("date")


def pst_hour(timestamp: ColumnOrName) -> Column:
    return F.hour(to_pst(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_to_minutes(seconds: ColumnOrName) -> Column:
    return as_column(seconds).cast("double") / 60


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    return as_column(seconds).cast("double") / 3600


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the index of the timestamp's hourly bucket, counted from the Unix epoch."""
    return F.unix_date(as_column(timestamp).cast("date")).cast("bigint") * 24 + F.hour(
        timestamp
    )


def epoch_half_hour(timestamp: ColumnOrName) -> Column:
    """Return the index of the timestamp's 30-minute bucket, counted from the Unix epoch."""
    return epoch_hour(timestamp) * 2 + (F.minute(timestamp) >= 30).cast("int")


def hour_start(bucket_index: ColumnOrName) -> Column:
    return F.expr(EPOCH) + as_column(bucket_index) * F.expr("INTERVAL 1 HOUR")


def half_hour_start(bucket_index: ColumnOrName) -> Column:
    return F.expr(EPOCH) + as_column(bucket_index) * F.expr("INTERVAL 30 MINUTES")


def format_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return as_column(timestamp).cast("date").cast("string")


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as HH:mm:ss, truncating fractional seconds."""
    return F.substring(
        F.substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )


def format_iso_timestamp(timestamp: ColumnOrName, zone: str = "Z") -> Column:
    """Format as an ISO 8601 string that round-trips through `parse_instant`. Omits fractional seconds if zero."""
    return F.concat(
        F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T")),
        F.lit(zone),
    )
