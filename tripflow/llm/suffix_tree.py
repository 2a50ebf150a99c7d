"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model of the corpus. Each deeper node represents a context of preceding
tokens, and is retained only if its next-token distribution diverges from that of its suffix. A
token is scored using the longest retained suffix of the preceding text.

Each level is a table that grows with the corpus. A retained context applies a backoff weight to its
suffix's distribution, and each explicitly modeled token has an additional factor. The log
probability of a text is therefore a sum of terms, one per n-gram occurrence, looked up with a join.
The most frequent terms are broadcast, which removes most rows from the join without changing any
score. The remaining n-grams are still larger than the source texts, so they are joined in
compressed packs, one shard of documents at a time.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import limit_arrow_batch_size, sizes_to_offsets, sanitize_text
from tripflow.llm.packs import (
    to_compressed_arrow,
    decompress,
    iter_blocks,
    pack,
    unpack,
)
from tripflow.llm.runs import (
    KeyIndex,
    NgramBatch,
    Screen,
    NgramCounts,
    assign_buckets,
    count_ngrams,
    hash_keys,
    word_hashes,
)
from tripflow.llm.words import Words
from tripflow.workspace import materialize, materialize_and_clean_shuffle

END = "END"  # Words are lowercased, so none can collide with this token.
HOT_TERMS_BYTES = 12 * 2**20
_BYTES_PER_TERM = 20
_BUCKET_BYTES = 16 * 2**20
_BUCKETS_PER_CORE = 4
_MIN_SHARE_BYTES = 32 * 2**20
_MAX_SHARES = 4
_SUM_COLUMNS = ("n_known", "log_counts", "lifts")
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.string(), "asked": pa.int64(), "pack": pa.binary()}
)


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing parameters for a suffix tree.

    An n-gram is modeled explicitly if it occurs at least ``min_count`` times, regardless of corpus
    size; a context needs ``context_factor`` times as many occurrences. A context is retained if its
    count times its KL divergence from its suffix exceeds ``min_gain`` nats per modeled token.
    ``discount`` is subtracted from counts, and ``prior`` is the suffix distribution's pseudocount.
    """

    max_depth: int = 3
    min_count: int = 3
    context_factor: int = 10
    min_gain: float = 1.0
    discount: float = 0.75
    prior: float = 100.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: the ``count`` of each token (``key``), corpus totals, and the deeper nodes.

    ``contexts`` holds the retained contexts, and ``runs`` their n-grams (a context plus a modeled
    next token). Both have ``key``, ``count`` and ``lift``, the log10 of the probability factor.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    depth: int
    contexts: DataFrame
    runs: DataFrame


def _tokenize(texts: pa.Array) -> Words:
    lowercased = pc.ascii_lower(texts)
    end = pa.scalar(END, texts.type)
    space = pa.scalar(" ", texts.type)
    return Words.of(pc.binary_join_element_wise(lowercased, end, space))


def _count_tokens(texts: pa.Array) -> NgramCounts:
    ids, vocabulary = _tokenize(texts).encoded()
    return vocabulary, word_hashes(vocabulary), np.bincount(ids)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def _bucket_count(docs: DataFrame, total_bytes: float) -> int:
    """Return enough buckets for ``total_bytes`` to bound bucket size and keep every core busy."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / _BUCKET_BYTES), _BUCKETS_PER_CORE * cores)


def _count_candidate_ngrams(
    texts: pa.Array, depth: int, contexts: Screen, suffixes: Screen
) -> NgramCounts:
    """Count the n-grams at ``depth`` whose context and suffix may both be frequent."""
    ngrams = NgramBatch(_tokenize(texts))
    starts = ngrams.starts(depth + 1)
    starts = starts[contexts.passes(ngrams.hashes(starts, depth))]
    return ngrams.tally(
        starts[suffixes.passes(ngrams.hashes(starts + 1, depth))], depth + 1
    )


def _build_next_level(
    counts: DataFrame,
    contexts: DataFrame,
    suffixes: DataFrame,
    depth: int,
    config: SuffixTreeConfig,
) -> DataFrame:
    """Smooth each context's next-token distribution and test its divergence from its suffix's.

    ``lift`` is set only for n-grams of retained contexts, and ``context_lift`` for one per context.
    """
    suffix_prob = F.col("inherited")
    context_count = F.col("seen")
    prob = (F.col("count") - config.discount + config.prior * suffix_prob) / (
        context_count + config.prior
    )
    context_window = Window.partitionBy("context")
    ngram_stats = (
        counts.withColumn("suffix", F.substring_index("key", " ", -depth))
        .join(
            suffixes.selectExpr("key AS suffix", "probability AS inherited"), "suffix"
        )
        .withColumn("context", F.substring_index("key", " ", depth))
        .join(contexts.selectExpr("key AS context", "count AS seen"), "context")
        .withColumns(
            {
                "rest": 1 - F.sum(prob).over(context_window),
                "inherited_rest": 1 - F.sum(suffix_prob).over(context_window),
                "told_divergence": F.sum(prob * F.log(prob / suffix_prob)).over(
                    context_window
                ),
                "eldest": F.min("key").over(context_window) == F.col("key"),
            }
        )
    )
    backoff = F.col("rest") / F.col("inherited_rest")
    divergence = F.col("told_divergence") + F.col("rest") * F.log(backoff)
    retained = F.col("retained")
    return ngram_stats.withColumn(
        "retained",
        context_count * divergence
        > config.min_gain * F.count("*").over(context_window),
    ).select(
        "key",
        "count",
        "seen",
        F.when(retained, prob).otherwise(suffix_prob).alias("probability"),
        F.when(retained, F.log10(prob / (suffix_prob * backoff))).alias("lift"),
        F.when(retained & F.col("eldest"), F.log10(backoff)).alias("context_lift"),
    )


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every document, with one pass per level.

    Each text is tokenized into ASCII-lowercased words plus an end token. Null is treated as empty,
    and duplicate rows are counted each time. With no training documents, every token is unknown.
    """
    count = F.col("count")
    text_bytes = _total_text_bytes(docs)

    def compute_counts(
        count_fn: Callable[[pa.Array], NgramCounts], length: int, min_count: int
    ) -> DataFrame:
        buckets = _bucket_count(docs, text_bytes * length)
        return materialize_and_clean_shuffle(
            count_ngrams(docs, count_fn, min_count, buckets)
        )

    vocabulary = compute_counts(_count_tokens, length=1, min_count=1)
    total_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum(count)), F.count("*")
    ).first()

    level = vocabulary.filter(count >= config.min_count)
    level = level.withColumn(
        "probability", (count + 1) / (total_tokens + vocab_size + 1)
    )
    contexts, ngrams = [], []
    for depth in range(1, config.max_depth + 1):
        frequent_contexts = level.filter(
            count >= config.context_factor * config.min_count
        )
        if frequent_contexts.isEmpty():
            break
        screens = {
            "contexts": Screen.of(frequent_contexts),
            "suffixes": Screen.of(level),
        }
        counts = compute_counts(
            partial(_count_candidate_ngrams, depth=depth, **screens),
            depth + 1,
            config.min_count,
        )
        level = materialize_and_clean_shuffle(
            _build_next_level(counts, frequent_contexts, level, depth, config)
        )
        contexts.append(
            level.select(F.substring_index("key", " ", depth), "seen", "context_lift")
        )
        ngrams.append(level.select("key", "count", "lift"))

    def union_retained(levels: list[DataFrame]) -> DataFrame:
        empty = vocabulary.withColumn("lift", F.lit(0.0)).limit(0)
        combined = reduce(lambda acc, df: acc.union(df), levels, empty)
        return combined.filter(F.col("lift").isNotNull())

    return SuffixTree(
        vocabulary,
        total_tokens,
        vocab_size,
        len(ngrams),
        union_retained(contexts),
        union_retained(ngrams),
    )


def _split_hot_terms(
    terms: DataFrame, shortcut_bytes: int
) -> tuple[pa.Table, DataFrame, int]:
    """Return the hot terms that fit in ``shortcut_bytes`` (summed by key), the rest and its size."""
    size = F.sum(F.octet_length("key") + _BYTES_PER_TERM).alias("size")
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts per level.
    sizes = (
        terms.groupBy("count").agg(size).toArrow().sort_by([("count", "descending")])
    )
    over_budget = np.cumsum(sizes["size"].to_numpy()) > shortcut_bytes
    is_hot = F.col("count") > int(sizes["count"].to_numpy()[over_budget].max(initial=0))
    sums = (F.sum(name).alias(name) for name in ("log_count", "lift"))
    hot_terms = (
        terms.filter(is_hot).groupBy("key").agg(*sums).toArrow().combine_chunks()
    )
    rare_bytes = int(sizes["size"].to_numpy()[over_budget].sum())
    return hot_terms, terms.filter(~is_hot).drop("count"), rare_bytes


def _values_by_key(terms: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct keys and their ``_SUM_COLUMNS`` totals. Index -1 holds 0, for misses."""
    encoded = terms["key"].combine_chunks().dictionary_encode()
    keys = encoded.dictionary
    log_counts = terms["log_count"].to_numpy()
    columns = (log_counts > 0, log_counts, terms["lift"].to_numpy())
    return keys, [
        np.bincount(encoded.indices.to_numpy(), column, len(keys) + 1)
        for column in columns
    ]


def _pack_terms_by_bucket(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    bucketed = (
        batch.append_column(
            "bucket", pa.array(assign_buckets(hash_keys(batch["key"]), buckets))
        )
        for batch in batches
    )
    for block in iter_blocks(bucketed):
        yield pack(pa.Table.from_batches(block))


def _score_frequent_terms(
    docs: pa.RecordBatch, depth: int, screen: Screen, shortcut: Broadcast, buckets: int
) -> tuple[pa.Table, pa.Table]:
    """Return per-document sums over the broadcast terms, and unmatched n-grams with their ``row``."""
    ngrams, (index, values) = NgramBatch(_tokenize(docs["text"])), shortcut.value
    sums = np.zeros((len(_SUM_COLUMNS), len(docs)))
    unmatched = []
    for length in range(1, depth + 2):
        starts = ngrams.starts(length)
        keys = ngrams.words.strings
        hashes = ngrams.hashes(starts, length)
        if length > 1:
            candidates = np.flatnonzero(screen.passes(hashes))
            starts = starts[candidates]
            hashes = hashes[candidates]
            keys = ngrams.keys(starts, length)
        doc_indices, term_indices = ngrams.words.owners[starts], index.find(
            keys, hashes
        )
        sums += [
            np.bincount(doc_indices, column[term_indices], len(docs))
            for column in values
        ]
        misses = np.flatnonzero(term_indices < 0)
        lookups = {
            "key": keys.take(misses),
            "row": docs["row"].take(doc_indices[misses]),
        }
        unmatched.append(
            pa.table({"bucket": assign_buckets(hashes[misses], buckets), **lookups})
        )
    scored = {name: docs[name] for name in ("row", "doc_id", "text_hash")}
    scored |= {"n_tokens": ngrams.words.counts, **dict(zip(_SUM_COLUMNS, sums))}
    return pa.table(scored), pa.concat_tables(unmatched)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    score: Callable[[pa.RecordBatch], tuple[pa.Table, pa.Table]],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield request packs of rare n-grams and one pack of partial sums per document ``block``.

    Only the partial sums pack sets ``asked``, the number of request packs for the block.
    """
    for parts in iter_blocks(
        map(score, batches), lambda part: part[0].nbytes + part[1].nbytes
    ):
        sums, rare_ngrams = map(pa.concat_tables, zip(*parts))
        # Include a text checksum in the id, so a retry that numbers rows differently cannot match.
        block_id = (
            f"{sums['row'][0]} {zlib.crc32(sums['text_hash'].to_numpy().tobytes())}"
        )
        packs = pack(rare_ngrams).to_pylist() if len(rare_ngrams) else []
        bucket = zlib.crc32(block_id.encode()) % buckets
        sums_pack = to_compressed_arrow(sums.drop_columns("text_hash"))
        packs.append({"bucket": bucket, "asked": len(packs), "pack": sums_pack})
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, **row} for row in packs],
            _RESPONSE_SCHEMA.append(pa.field("bucket", pa.int64())),
        )


def _resolve_lookup_requests(questions: pa.Table, term_packs: pa.Table) -> pa.Table:
    """Replace each n-gram pack in a bucket with the per-``row`` sums of its matching terms."""
    term_schema = pa.schema(
        {"key": pa.string(), "lift": pa.float64(), "log_count": pa.float64()}
    )
    term_tables = [term_schema.empty_table(), *map(unpack, term_packs["pack"])]
    keys, values = _values_by_key(
        pa.concat_tables(term_tables, promote_options="permissive")
    )

    def sum_by_row(packs: pa.ChunkedArray) -> Iterator[bytes]:
        for block in iter_blocks(map(unpack, packs)):
            matches = pc.index_in(pa.concat_tables(block)["key"], keys).fill_null(-1)
            ends = sizes_to_offsets([len(ngrams) for ngrams in block])[1:]
            for ngrams, term_indices in zip(block, np.split(matches.to_numpy(), ends)):
                rows = ngrams["row"].combine_chunks().dictionary_encode()
                totals = (
                    np.bincount(rows.indices.to_numpy(), column[term_indices])
                    for column in values
                )
                yield to_compressed_arrow(
                    pa.table([rows.dictionary, *totals], ["row", *_SUM_COLUMNS])
                )

    is_request = pc.is_null(questions["asked"])
    block_ids, packs = (
        questions[name].filter(is_request) for name in ("block", "pack")
    )
    responses = {
        "block": block_ids,
        "asked": [None] * len(packs),
        "pack": list(sum_by_row(packs)),
    }
    passthrough = (
        questions.filter(pc.invert(is_request))
        .select(_RESPONSE_SCHEMA.names)
        .cast(_RESPONSE_SCHEMA)
    )
    return pa.concat_tables([pa.table(responses, _RESPONSE_SCHEMA), passthrough])


def _sum_partial_scores(packs: pa.Table) -> pa.Table:
    """Add a block's lookup responses to its partial sums and return per-document totals."""
    if packs["asked"].drop_null().to_pylist() != [len(packs) - 1]:
        raise RuntimeError(
            "a rerun read the documents in another order; checkpoint them first"
        )
    is_response = pc.is_null(packs["asked"])
    docs = decompress(packs["pack"].filter(pc.invert(is_response))[0])
    rows = docs["row"].to_numpy()
    sums = {name: docs[name].to_numpy().copy() for name in _SUM_COLUMNS}
    for response in map(decompress, packs["pack"].filter(is_response)):
        doc_indices = np.searchsorted(rows, response["row"].to_numpy())
        for name, totals in sums.items():
            totals[doc_indices] += response[name].to_numpy()
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": docs["n_tokens"], **sums})


def score_documents(
    docs: DataFrame, tree: SuffixTree, shortcut_bytes: int = HOT_TERMS_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text under the tree, and ``base_score`` under the
    root unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training. A null
    or empty text is just the end token. Rows are scored independently, regardless of their ids. Up
    to ``shortcut_bytes`` of the tree are broadcast, and the rest is joined.
    """
    ngram_terms = tree.contexts.union(tree.runs).withColumn("log_count", F.lit(0.0))
    root_terms = tree.vocabulary.selectExpr(
        "*", "0D AS lift", "log10(count + 1) AS log_count"
    )
    # Coalesce the levels' many small partitions, which would each produce their own small packs.
    num_partitions = _bucket_count(docs, tree.train_tokens * (tree.depth + 1))
    all_terms = root_terms.unionByName(ngram_terms).coalesce(num_partitions)
    hot_terms, rare_terms, rare_bytes = _split_hot_terms(all_terms, shortcut_bytes)
    keys, values = _values_by_key(hot_terms)
    broadcast_terms = docs.sparkSession.sparkContext.broadcast((KeyIndex(keys), values))
    limit_arrow_batch_size(docs.sparkSession)
    text_bytes = _total_text_bytes(docs)
    num_shards = min(text_bytes // _MIN_SHARE_BYTES + 1, _MAX_SHARES)
    buckets = _bucket_count(docs, rare_bytes + text_bytes / num_shards)
    term_packs = rare_terms.mapInArrow(
        partial(_pack_terms_by_bucket, buckets=buckets), "bucket long, pack binary"
    )
    term_packs = materialize(term_packs)
    screen = Screen.of(ngram_terms.coalesce(num_partitions))
    score = partial(
        _score_frequent_terms,
        depth=tree.depth,
        screen=screen,
        shortcut=broadcast_terms,
        buckets=buckets,
    )
    build_requests = partial(_build_lookup_requests, score=score, buckets=buckets)
    zeros = ("0L AS n_tokens", *(f"0D AS {name}" for name in _SUM_COLUMNS))
    schema = docs.selectExpr("doc_id", *zeros).schema.toNullable()

    def score_shard(shard: int) -> DataFrame:
        indexed_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id", "text"), num_shards) == shard
        ).select(
            "doc_id",
            sanitize_text("text").alias("text"),
            F.xxhash64("text").alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        )
        return materialize_and_clean_shuffle(
            indexed_docs.mapInArrow(
                build_requests, "block string, asked long, pack binary, bucket long"
            )
            .groupBy("bucket")
            .cogroup(term_packs.groupBy("bucket"))
            .applyInArrow(
                _resolve_lookup_requests, "block string, asked long, pack binary"
            )
            .groupBy("block")
            .applyInArrow(_sum_partial_scores, schema)
        )

    log_total = math.log10(tree.train_tokens + tree.distinct_tokens + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * log_total
    return reduce(
        lambda acc, df: acc.union(df), map(score_shard, range(num_shards))
    ).select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lifts")).alias("score"),
    )
