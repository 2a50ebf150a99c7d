"""URL filtering with allow and block rules on hosts and paths.

With its labels reversed, a host is a prefix of all its subdomains. One sort-merge prefix join
therefore matches each page's host to the rule hosts, and a second matches the rule paths for each
of those hosts. Nothing is broadcast, so the rules table can be as large as the pages table, and no
Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import ascii_lower, null_to_empty, url_host, url_path
from tripflow.llm.prefix_join import prefix_join

ALLOW, BLOCK = "allow", "block"
_KEY_SEPARATOR = b"\xfe"


def _host_key(host_col: str) -> Column:
    """Map ``example.org`` to ``org.example.``. The trailing dot avoids matching ``examples.org``."""
    labels = F.reverse(F.split(host_col, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_col: str, path_col: str) -> Column:
    return F.concat(
        _host_key(host_col), F.lit(_KEY_SEPARATOR), F.col(path_col).cast("binary")
    )


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``page`` (id, host and path) to every matching ``rule`` and its ``verdict``."""
    host_matches = prefix_join(
        pages.select(_host_key("page.host").alias("key"), "page"),
        rules.select(_host_key("host").alias("key"), "host"),
    )
    rule = F.concat("host", "path").alias("rule")
    return prefix_join(
        host_matches.select(_path_key("host", "page.path").alias("key"), "page"),
        rules.select(_path_key("host", "path").alias("key"), rule, "verdict"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and
    all subdomains, by path prefix. The longest rule takes precedence, and ties go to block rules.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages are preserved,
    and duplicate rules count once. A rule with a null path matches all paths; one with a null host
    or an unknown verdict is ignored.
    """
    rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower("host").alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    page = F.struct(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    pages = pages.select(page.alias("page"))
    best_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner")
    best_matches = _match_rules(pages, rules).groupBy("page").agg(best_match)
    return pages.join(best_matches, "page", "left").select(
        "page.*",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
