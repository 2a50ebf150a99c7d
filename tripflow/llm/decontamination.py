"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of (shingle, offset)
pairs. A passage that matches ``needed`` of a window's ``n`` shingles must match at least one of any
``n - needed + 1`` of them. Only that many shingles, the rarest in the corpus, are therefore joined
with the documents. Candidates that pass the length and position filters are then verified word for
word. No Python runs on the executors.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import pushdown_barrier
from tripflow.llm.columns import null_to_empty
from tripflow.llm.key_filter import KeyFilter
from tripflow.workspace import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
MAX_BROADCAST_BYTES = 128 * 2**20
# Conservative size estimates for a row's fixed fields and an array element in Spark's row format.
_ROW_BYTES, _ELEMENT_BYTES = 128, 24


def _tokenize() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        null_to_empty("text"), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _shingle_hash(words_col: str, start_col: str, width: int) -> Column:
    return F.xxhash64(
        *(F.get(words_col, F.col(start_col) + offset) for offset in range(width))
    )


def _build_benchmark_windows(
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment_percent: int,
) -> DataFrame:
    """Return each distinct ``window``, its ``item_ids`` and its match threshold (``needed``)."""
    items = benchmark.select("item_id", pushdown_barrier(_tokenize()).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.filter(F.size("words") > 0)
        .select(F.col("item_id").cast("string"), F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("length", F.size("window"))
        .withColumn("width", F.least("length", F.lit(shingle_words)))
        .withColumn("shingles", F.col("length") - F.col("width") + 1)
        .withColumn("needed", F.ceil(F.col("shingles") * containment_percent / 100))
        .withColumn("prefix_size", F.col("shingles") - F.col("needed") + 1)
    )


def _collect_window_stats(windows: DataFrame) -> tuple[list[int], int]:
    """Return the distinct shingle widths and an upper bound on the broadcast size in bytes."""
    content = F.concat("window", "item_ids")
    row_bytes = (
        _ROW_BYTES
        + _ELEMENT_BYTES * F.size(content)
        + F.octet_length(F.array_join(content, ""))
    )
    widths, total_bytes = windows.agg(
        F.collect_set("width"), F.sum(row_bytes * F.col("prefix_size"))
    ).first()
    return sorted(widths) or [1], total_bytes or 0


def _explode_shingles(tokenized_docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one ``shingle`` row per document, ``position`` and shingle width."""
    shingles = [_shingle_hash("words", "position", width) for width in widths]
    return tokenized_docs.select(
        "*",
        F.size("words").alias("n_words"),
        F.posexplode("words").alias("position", "word"),
    ).select(
        *tokenized_docs.columns,
        "n_words",
        "position",
        (F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]).alias(
            "shingle"
        ),
    )


def _select_prefix_shingles(
    windows: DataFrame,
    occurrences: DataFrame,
    widths: Sequence[int],
    use_broadcast: bool,
) -> DataFrame:
    """Select the ``prefix_size`` shingles of each window with the lowest corpus frequency."""
    hashes_by_width = (
        F.when(F.col("width") == n, _shingle_hash("window", "offset", n))
        for n in widths
    )
    shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1))
    ).withColumn("shingle", F.coalesce(*hashes_by_width))
    if use_broadcast:
        occurrences = occurrences.join(
            F.broadcast(shingles.select("shingle")), "shingle", "semi"
        )
    else:
        occurrences = KeyFilter.of(shingles, "shingle").possible(
            occurrences.select("shingle")
        )
    rarest_first = Window.partitionBy("window").orderBy(
        F.col("count").asc_nulls_first(), "offset"
    )
    return (
        shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("prefix_size"))
        .select("shingle", "offset", "window", "length", "width", "needed", "item_ids")
    )


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles and keep each ``start`` at which the window fits in the document."""
    return (
        occurrences.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.col("start").between(0, F.col("n_words") - F.col("length")))
    )


def _find_candidates_with_shuffle(
    tokenized_docs: DataFrame, occurrences: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Run ``_find_candidates``, Bloom-filtering shingles and then documents before each shuffle."""
    filtered_occurrences = KeyFilter.of(prefixes, "shingle").possible(
        occurrences.drop("words")
    )
    candidates = materialize(
        _find_candidates(filtered_occurrences, prefixes.hint("merge")).distinct()
    )
    candidate_docs = KeyFilter.of(candidates, "doc_id").possible(tokenized_docs)
    join_condition = F.col("found_in").eqNullSafe(F.col("doc_id"))
    return candidates.withColumnRenamed("doc_id", "found_in").join(
        candidate_docs.hint("merge"), join_condition
    )


def _count_shared_shingles() -> Column:
    """Count the shingles that match at the same offset in ``passage`` and ``window``."""

    def matches_at(start: Column) -> Column:
        return F.slice("passage", start, "width") == F.slice("window", start, "width")

    return F.size(
        F.filter(F.sequence(F.lit(1), F.col("length") - F.col("width") + 1), matches_at)
    )


def find_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment_percent: int = 100,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find every document span that matches a window of an item in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. ASCII case
    and punctuation are ignored. A ``containment_percent`` below 100 allows word substitutions.
    Each output row has ``doc_id``, the zero-based ``start`` and ``length`` in words, and the
    window's ``item_ids`` as strings. Null texts are treated as empty, spans from duplicate rows are
    deduplicated, and items with a null id are matched but omitted from ``item_ids``.

    If the benchmark's estimated size is within ``max_broadcast_bytes``, it is broadcast and the
    documents are not shuffled. Otherwise, rows are prefiltered with a ``KeyFilter`` and
    shuffle-joined, with the same result.
    """
    if not 0 < containment_percent <= 100 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "windows and shingles need words, and a containment of 1 to 100 percent"
        )
    windows = materialize(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, containment_percent
        )
    )
    widths, estimated_bytes = _collect_window_stats(windows)
    use_broadcast = estimated_bytes <= max_broadcast_bytes

    tokenized_docs = docs.select("doc_id", pushdown_barrier(_tokenize()).alias("words"))
    occurrences = _explode_shingles(tokenized_docs, widths)
    prefixes = materialize(
        _select_prefix_shingles(windows, occurrences, widths, use_broadcast)
    )
    if use_broadcast:
        candidates = _find_candidates(occurrences, F.broadcast(prefixes))
    else:
        candidates = _find_candidates_with_shuffle(
            tokenized_docs, occurrences, prefixes
        )
    passage = pushdown_barrier(F.slice("words", F.col("start") + 1, F.col("length")))
    return (
        candidates.withColumn("passage", passage)
        .filter(
            (F.size("passage") == F.col("length"))
            & (_count_shared_shingles() >= F.col("needed"))
        )
        .select("doc_id", "start", "length", "item_ids")
        .distinct()
    )


def contamination_report(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each row of ``docs``.

    ``n_hit`` counts the words covered by ``spans``. Rows with the same id get the same spans.
    """
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits_by_doc = spans.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(positions)))).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return (
        docs.select("doc_id", F.size(_tokenize()).cast("long").alias("n_words"))
        .join(hits_by_doc, F.col("found_in").eqNullSafe(F.col("doc_id")), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
