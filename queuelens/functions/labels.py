"""Display formatting for rounded numbers, wait times and axis ticks."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName, as_column, or_default
from queuelens.functions.times import seconds_to_hours, seconds_to_minutes

NOT_AVAILABLE = "N/A"


def format_or_na(value: ColumnOrName) -> Column:
    """Cast the value to a string, using N/A for null."""
    return or_default(as_column(value).cast("string"), NOT_AVAILABLE)


def format_template(
    template: str, *args: ColumnOrName, **kwargs: ColumnOrName
) -> Column:
    """Interpolate columns into a `str.format`-style template.

    Returns null if any interpolated value is null. Much faster than `format_string`.
    """
    positional_args, parts = iter(args), []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if field is not None:
            parts.append(
                as_column(kwargs[field] if field else next(positional_args)).cast(
                    "string"
                )
            )
    return F.concat(*parts)


def _pad_two_digits(number: ColumnOrName) -> Column:
    return F.lpad(as_column(number).cast("string"), 2, "0")


def _format_small_decimal(number: Column) -> Column:
    return F.call_function("format_number", number, F.lit("0.0"))


def one_decimal(number: ColumnOrName) -> Column:
    """Format to one decimal place without thousands separators, rounding the exact binary value half to even."""
    number = as_column(number)
    # Java prints only enough digits to uniquely identify a large double, so split it into exact high and low parts.
    high = F.floor(number / 2**32)
    tenths = high.cast("decimal(20,0)") * (10 * 2**32) + F.rint(
        (number - high * float(2**32)) * 10
    ).cast("bigint")
    exact = (tenths / 10).cast("decimal(32,1)").cast("string")
    return F.when(
        F.abs(number).between(float(2**40), float(2**90)), exact
    ).otherwise(_format_small_decimal(number))


def wait_label(seconds: ColumnOrName) -> Column:
    """Format a wait time as whole minutes (under an hour), hours (under a day) or days."""
    hours = seconds_to_hours(seconds)
    return (
        F.when(
            hours >= 24, format_template("{} days", _format_small_decimal(hours / 24))
        )
        .when(hours >= 1, format_template("{} hours", _format_small_decimal(hours)))
        .otherwise(
            format_template("{} minutes", seconds_to_minutes(seconds).cast("bigint"))
        )
    )


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as HH:00."""
    return format_template("{}:00", _pad_two_digits(hour))


def tick_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as MM/dd HH:mm."""
    extractors = (F.month, F.dayofmonth, F.hour, F.minute)
    return format_template(
        "{}/{} {}:{}", *(_pad_two_digits(extract(timestamp)) for extract in extractors)
    )
