"""UTC date and timestamp helpers, computed from the epoch regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000

# Document timestamp format: ISO 8601 in UTC, with no offset and optional fractional seconds.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def period_number(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_number(time, DAY_SECONDS).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the UTC hour."""
    return F.timestamp_seconds(period_number(time, HOUR_SECONDS) * HOUR_SECONDS)


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(period_number(time, HOUR_SECONDS), F.lit(24)).cast("int")


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week containing ``time``."""
    return F.next_day(F.date_sub(utc_day(time), 7), "Mon")


def _format_iso_seconds(time: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def stamp_text(time: ColumnOrName) -> Column:
    """Format ``time`` as a document timestamp, with six fractional digits unless all are zero."""
    micros = F.pmod(F.unix_micros(time), F.lit(SECOND_MICROS))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        _format_iso_seconds(time), F.when(micros > 0, fraction).otherwise("")
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a document timestamp as UTC, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def object_label(time: ColumnOrName) -> Column:
    """Return the archive object name for ``time``, ``rides/yyyyMMddTHHmmss.json`` (not unique)."""
    return F.concat(
        F.lit("rides/"),
        F.translate(_format_iso_seconds(time), "-:", ""),
        F.lit(".json"),
    )
