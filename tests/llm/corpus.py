"""Helpers for building small test corpora. All text is synthetic, some deliberately low quality."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.comparing import collect_dicts
from tripflow.workspace import create_small_dataframe

SYLLABLES = {
    "north": "ka ri mo tu sen vä lin ho pe jy".split(),
    "south": "za gue ño bel dra os ci que ma ur".split(),
    "east": "шо ка ли ну вер то ми да жи по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE",
    "12 345 !!",
    "nul\x00inside and\x1cno\x85break\u00a0here\u2003either",
    "ÉCOLE école İ ß 😀 漢字 e\u0301",
    "a a a a a a a a",
    "line\nline\n\n\n line\nline\r\nline",
    "x" * 30_000,
]


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in tokens)


def spoiled(seed: int, words: int = 80) -> str:
    """Generate low-quality text: symbol noise for odd seeds, all uppercase for even seeds."""
    text = prose(seed, words)
    return text.replace(" ", "### ") if seed % 2 else text.upper()


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(to_lower))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_labelled_docs(
    spark: SparkSession, count: int = 150
) -> tuple[DataFrame, DataFrame]:
    """Create documents and labels, with every third document low quality.

    The labels include a null value, an unmatched id and a duplicate row.
    """
    texts = [prose(n, 60 + n) if n % 3 else spoiled(n, 60 + n) for n in range(count)]
    labels = [(n, int(n % 3 > 0)) for n in range(1, count)] + [
        (0, None),
        (-1, 0),
        (1, 1),
    ]
    return documents(spark, texts), table(spark, "doc_id long, quality int", labels)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal names, plus one with a dotted name."""
    return df.selectExpr("*", *(f"'stray' AS `{name}`" for name in (*names, "a.b")))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``key``."""
    return sorted(collect_dicts(df), key=lambda row: row[key])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
