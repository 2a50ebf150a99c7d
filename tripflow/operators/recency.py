"""Read the latest day of the archive without parsing all earlier uploads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import utc_day
from tripflow.operators.decoding import archived_trips

PROBED_UPLOADS = 100
# JSON Unicode escapes that could encode a letter or the underscore in the agent_timestamp key.
_KEY_ESCAPE = r"\\u00[567]"


def _earlier_days_pattern(day: date) -> str:
    """Build a regex for ISO dates before ``day``: a shared prefix followed by a lower digit."""
    iso_date = day.isoformat()
    return "|".join(
        f"{iso_date[:i]}[0-{int(digit) - 1}]"
        for i, digit in enumerate(iso_date)
        if digit > "0"
    )


def _may_be_stamped_since(day: date) -> Column:
    """Build a predicate that is false only if all candidate timestamps precede ``day``."""
    body = F.col("body")
    recent_pattern = rf'"agent_timestamp"(?!\s*:\s*"(?:{_earlier_days_pattern(day)}))'
    return body.rlike(recent_pattern) | body.rlike(_KEY_ESCAPE)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest uploads, computing the cutoff first so the scan can skip older bodies."""
    times = (
        uploads.select("uploaded_at")
        .orderBy(F.desc("uploaded_at"))
        .limit(PROBED_UPLOADS)
    )
    cutoff = F.timestamp_micros(
        F.lit(times.select(F.unix_micros(F.min("uploaded_at"))).first()[0])
    )
    return uploads.filter(F.col("uploaded_at") >= cutoff).limit(PROBED_UPLOADS)


def recent_trips(uploads: DataFrame) -> DataFrame:
    """Return all archived trips from the latest day, possibly with some earlier trips.

    The latest uploads give a lower bound for that day. A regex prefilter, which is much cheaper
    than parsing, then drops only the bodies that are guaranteed to be older.
    """
    probed_trips = archived_trips(get_latest_uploads(uploads))
    cutoff_day = probed_trips.select(utc_day(F.max("agent_timestamp"))).first()[0]
    if cutoff_day:
        uploads = uploads.filter(_may_be_stamped_since(cutoff_day))
    return archived_trips(uploads)
