"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, as_column

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``.

    Return an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``.

    Return an empty string if the URL is null or has no ``://``.
    """
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
