"""Text matching that is case-insensitive for ASCII letters only."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, as_column

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: str) -> str:
    """Trim surrounding spaces from a Python string and lowercase its ASCII letters."""
    return label.strip(" ").translate(_TO_LOWER)


def normalize_label_column(label: ColumnOrName) -> Column:
    """Column version of ``normalize_label``. Avoids ``lower``, which changes non-ASCII letters."""
    return F.translate(F.trim(label), string.ascii_uppercase, string.ascii_lowercase)


def contains_fragment(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring ASCII case."""
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in substring)
    return as_column(text).rlike(f"(?i){escaped}")
