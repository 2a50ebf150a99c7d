"""Extract the main text of web pages by comparing pages from the same host.

Each host's pages are hashed into cohorts of bounded size so that large sites do not cause task
skew. A wrapper (extraction template) is induced for each cohort from all of its pages.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.batches import limit_arrow_batch_size, sanitize_text
from tripflow.llm.columns import url_host
from tripflow.llm.dom import Page
from tripflow.llm.wrappers import Wrapper
from tripflow.workspace import materialize

COHORT_BYTES = 2**19
MIN_COHORT_PAGES = 16
MAX_BROADCAST_HOSTS = 2_000_000
_BYTES_PER_PAGE = 1024
_ROWS_PER_BATCH = 256


def _with_cohort(
    pages: DataFrame, cohort_bytes: int, max_broadcast_hosts: int
) -> DataFrame:
    """Add a deterministic ``cohort`` column that is independent of the input partitioning."""
    num_cohorts_by_size = F.ceil(
        F.sum(F.octet_length("html") + _BYTES_PER_PAGE) / cohort_bytes
    )
    num_cohorts = F.least(
        num_cohorts_by_size, F.floor(F.count("*") / MIN_COHORT_PAGES)
    ).alias("cohorts")
    pages = pages.withColumn("site", F.xxhash64("host"))
    large_sites = materialize(
        pages.groupBy("site").agg(num_cohorts).where(F.col("cohorts") > 1)
    )
    large_sites = (
        F.broadcast(large_sites)
        if large_sites.count() <= max_broadcast_hosts
        else large_sites.hint("shuffle_hash")
    )
    page_hash = F.xxhash64("page_id", "url", "html")
    # Pages without a host belong to no site, so each gets its own cohort.
    cohort = F.when(F.col("host") == "", page_hash).otherwise(
        F.pmod(page_hash, F.nvl("cohorts", F.lit(1)))
    )
    return (
        pages.join(large_sites, "site", "left")
        .withColumn("cohort", cohort)
        .drop("site", "cohorts")
    )


def extract_main_text(
    pages: DataFrame,
    cohort_bytes: int = COHORT_BYTES,
    max_broadcast_hosts: int = MAX_BROADCAST_HOSTS,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages``.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. It is empty if ``html`` is null or has no article. Duplicated articles are
    not mistaken for template text. A page with no host, or the only page on its host, is extracted
    using its own markup alone. Ties between regions go to the outermost, then the first. Duplicate
    rows are preserved.
    """
    limit_arrow_batch_size(pages.sparkSession)
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    arrow_schema = to_arrow_schema(schema)

    def extract_cohort_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for batch in batches:
            row_counts.update(
                zip(*batch.select(["page_id", "url", "html"]).to_pydict().values())
            )
        parsed_pages = {
            source: Page(source)
            for source in sorted({source for _, _, source in row_counts})
        }
        wrapper = Wrapper(list(parsed_pages.values()))
        texts = {
            source: "\n".join(wrapper.article(page))
            for source, page in parsed_pages.items()
        }
        for batch_rows in batched(row_counts.elements(), _ROWS_PER_BATCH):
            ids, urls, sources = zip(*batch_rows)
            yield pa.record_batch(
                [ids, urls, [texts[s] for s in sources]], schema=arrow_schema
            )

    pages_with_host = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        url_host("url").alias("host"),
    )
    cohorts = _with_cohort(pages_with_host, cohort_bytes, max_broadcast_hosts).groupBy(
        "host", "cohort"
    )
    return cohorts.applyInArrow(extract_cohort_text, schema)
