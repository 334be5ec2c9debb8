"""Score texts with a probabilistic suffix tree trained on the corpus.

Training counts all tokens, both as words and as n-grams. The vocabulary and the tree built on it
both grow with the corpus, and are stored in a single table.

Only the most frequent entries (the head) are broadcast and scored map-side. The rest (the tail) is
partitioned into buckets, and a token that needs tail entries has its window shuffled to the single
bucket that holds all of them. Bloom filters prune windows that would have no match. Scores do not
depend on the size of the filters or the head, and even without either, each token shuffles at most
one short record.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    count,
    lit,
    log10,
    monotonically_increasing_id,
    rint,
    size,
    when,
    zeroifnull,
)

from halfstar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    coalesce_arrays,
    concat_ranges,
    runs,
)
from halfstar.llm.buckets import (
    PACKET_SCHEMA,
    RECORDS_PER_BLOCK,
    BucketSpec,
    VarintSerializer,
    bucket_count,
    make_bucket_spec,
)
from halfstar.llm.key_filter import BloomFilter, build_bloom_filter
from halfstar.llm.sequence_counts import count_sequences, count_words
from halfstar.llm.suffix_tree import build_suffix_tree
from halfstar.llm.windows import (
    BLANK,
    NgramKeys,
    top_frequency_condition,
    encode_windows,
    estimate_tokens_and_hot_keys,
    text_lengths,
    iter_token_blocks,
    window_keys,
)
from halfstar.llm.words import iter_text_slices
from halfstar.operators.frames import (
    alias_columns,
    store,
    store_with_metrics,
    temporary_tables,
    union_all,
)
from halfstar.session import small_arrow_batches

# Maximum number of top-frequency model entries broadcast to every task.
HEAD_ENTRIES = 2**19

# Logarithms are summed as fixed-point multiples of this unit, so sums are order-independent.
_UNIT = 2.0**-36
_TERMS = ["n_known", "word_score", "tree_score", "context_words"]
_TOTALS = ["row_id", "doc_id", "has_id", "n_tokens", *_TERMS]
_ENTRY, _WINDOW, _TOTAL = range(3)
_BLOCK_BYTES = 3 * 2**19
_SUMS_PER_BLOCK = 2**18
_NEIGHBOURING_ROWS = 64


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree hyperparameters.

    Contexts have up to ``max_depth`` words. An n-gram is frequent if it occurs at least
    ``min_count`` times, regardless of corpus size. See ``build_suffix_tree`` for ``min_gain``.
    """

    max_depth: int = 3
    min_count: int = 8
    min_gain: float = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the vocabulary, the tree's n-grams, and total and distinct token counts.

    ``entries`` has one row per key, with the columns of ``build_suffix_tree`` plus ``is_word``.
    """

    entries: DataFrame
    n_tokens: int
    n_distinct: int
    max_depth: int

    @property
    def denominator(self) -> int:
        """The add-one smoothing denominator at the root; all unknown words share one extra slot."""
        return self.n_tokens + self.n_distinct + 1


def fit_language_model(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Train on the ``text`` column, tokenised into ASCII-lowercased words plus an end token.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows all count. An
    empty table yields a model with no entries. Other columns are not read. Tokens and n-grams are
    identified by 64-bit hashes.
    """
    texts = documents.select("text")
    is_frequent = col("n") >= settings.min_count
    with small_arrow_batches(texts.sparkSession), temporary_tables(
        texts.sparkSession
    ) as keep:
        metric_exprs = {"n_tokens": zeroifnull(F.sum("n")), "n_distinct": count("*")}
        words, metrics = store_with_metrics(count_words(texts), **metric_exprs)
        n_tokens, n_distinct = (metrics[name] for name in metric_exprs)
        words = words.withColumn("suffixes", array().cast("array<bigint>"))
        frequent = words.where(is_frequent)
        head_keys = _collect_top_entries(
            frequent.where(top_frequency_condition(frequent, HEAD_ENTRIES))
        ).index
        sequences = count_sequences(
            texts,
            n_tokens,
            frequent,
            head_keys,
            settings.max_depth + 1,
            settings.min_count,
        )
        tree = build_suffix_tree(
            frequent, sequences, n_tokens + n_distinct + 1, settings.min_gain
        )
        grouped = union_all([frequent, tree]).groupBy("key", "n", "suffixes")
        merged = grouped.agg(*(F.max(name).alias(name) for name in ("backoff", "lift")))
        entries = keep(store(union_all([merged, words.where(~is_frequent)])))
    entries = entries.withColumn("is_word", size("suffixes") == 0)
    return LanguageModel(entries, n_tokens, n_distinct, settings.max_depth)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_context``.
    ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the same
    under the root (unigram) model. ``mean_context`` is the mean length of the contexts used.

    There is one output row per input row, including duplicates and rows with a null id, so empty
    input gives empty output. A null or empty text consists of the end token only. A model trained
    on no texts scores every text as 0. Other columns are not read.
    """
    spark = documents.sparkSession
    with small_arrow_batches(spark), temporary_tables(spark) as keep:
        return keep(store(_compute_scores(documents, model)))


def _compute_scores(documents: DataFrame, model: LanguageModel) -> DataFrame:
    scorer = _build_scorer(documents, model)
    ngram_keys = array_append("suffixes", col("key"))
    entries = model.entries.select(ngram_keys.alias("keys"), *_score_terms())
    # Sort so that row ids are deterministic across task retries.
    texts = documents.select(col("doc_id").cast("long"), "text")
    texts = texts.sortWithinPartitions("doc_id", "text")
    texts = texts.withColumn("row_id", monotonically_increasing_id())
    packets = [
        texts.mapInArrow(scorer.ask, PACKET_SCHEMA),
        entries.mapInArrow(scorer.deal_entries, PACKET_SCHEMA),
    ]
    partial_sums = scorer.by_route.reduce(
        union_all(packets), scorer.answer, PACKET_SCHEMA
    )
    totals = scorer.by_row.reduce(
        partial_sums, _reduce_totals, ", ".join(f"{n} BIGINT" for n in _TOTALS)
    )
    base_score = col("word_score") * _UNIT - col("n_tokens") * log10(
        lit(model.denominator)
    )
    return totals.select(
        when(col("has_id") > 0, col("doc_id")).alias("doc_id"),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("tree_score") * _UNIT).alias("score"),
        (col("context_words") / col("n_tokens")).alias("mean_context"),
    )


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring steps. ``head`` holds the broadcast keys and their score terms."""

    width: int
    head: Broadcast
    tail: BloomFilter
    by_route: BucketSpec
    by_row: BucketSpec

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each text's totals from the head, and the windows that may match tail entries."""
        head_keys, terms = self.head.value
        for rows in iter_text_slices(batches, _BLOCK_BYTES):
            tokens = np.concatenate(list(iter_token_blocks([rows])))
            ngrams = NgramKeys.of(tokens, self.width)
            lengths = text_lengths(tokens)
            head_depth, head_indices = ngrams.follow(head_keys.get_indexer)
            starts, row_ids = (
                lengths_to_offsets(lengths)[:-1],
                rows["row_id"].to_numpy(),
            )
            sums = sum(
                np.add.reduceat(terms.take(indices, axis=0), starts)
                for indices in head_indices
            )
            id_columns = rows["doc_id"].fill_null(0), rows["doc_id"].is_valid().cast(
                pa.int64()
            )
            totals = np.column_stack([row_ids, *id_columns, lengths, sums])
            yield self.by_route.scatter(_row_shuffle_keys(row_ids), totals, _TOTAL)

            tail_depth, _ = ngrams.follow(
                lambda keys: self.tail.may_hold(keys) - 1, head_depth
            )
            candidates = np.flatnonzero(tail_depth > head_depth)
            codes = encode_windows(
                tokens, head_indices[0], candidates, tail_depth, self.width
            )
            records = np.column_stack([np.repeat(row_ids, lengths)[candidates], *codes])
            yield self.by_route.scatter(
                ngrams.keys[head_depth[candidates], candidates], records, _WINDOW
            )

    def deal_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each tail entry's key and score terms, co-partitioned with its matching windows."""

        def to_keyed_records(entries: pa.RecordBatch) -> np.ndarray:
            lengths = entries["keys"].value_lengths().to_numpy()
            keys = np.zeros((self.width, len(entries)), np.int64)
            keys[concat_ranges(0, lengths), segment_ids(lengths)] = entries[
                "keys"
            ].flatten()
            head_depth, _ = NgramKeys(keys, lengths).follow(
                self.head.value[0].get_indexer
            )
            tail_rows = np.flatnonzero(head_depth < lengths)
            terms = (entries[name].to_numpy()[tail_rows] for name in _TERMS)
            return np.column_stack(
                [
                    keys[head_depth[tail_rows], tail_rows],
                    keys[lengths[tail_rows] - 1, tail_rows],
                    *terms,
                ]
            )

        for block in coalesce_arrays(map(to_keyed_records, batches), RECORDS_PER_BLOCK):
            yield self.by_route.scatter(block[:, 0], block[:, 1:], _ENTRY)

    def answer(self, contents: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Join windows to tail entries and emit partial sums per text, including head totals."""
        for block in coalesce_arrays(
            (self._found(*bucket) for bucket in contents), _SUMS_PER_BLOCK
        ):
            sums = _sum_by_row(block)
            yield self.by_row.scatter(_row_shuffle_keys(sums[:, 0]), sums)

    def _found(
        self, entries: np.ndarray, windows: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        window_idx, depth_idx = np.nonzero(windows[:, 1:] != BLANK)
        keys = window_keys(windows[:, 1:], self.head.value[0])[depth_idx, window_idx]
        entry_idx = pd.Index(entries[:, 0].copy()).get_indexer(keys)
        matches = entries.take(entry_idx[entry_idx >= 0], axis=0)
        matches[:, 0] = windows[window_idx[entry_idx >= 0], 0]
        padding = [1] * (len(_TOTALS) - matches.shape[1])
        return np.vstack([totals, np.insert(_sum_by_row(matches), padding, 0, axis=1)])


def _build_scorer(documents: DataFrame, model: LanguageModel) -> _Scorer:
    """Build a scorer whose head includes the documents' hot keys, even if rare or unseen in training."""
    spark = documents.sparkSession
    entries = model.entries
    width = model.max_depth + 1
    n_tokens, hot_keys = estimate_tokens_and_hot_keys(documents, width)
    in_head = top_frequency_condition(entries, HEAD_ENTRIES)
    head = _collect_top_entries(entries.where(in_head), *_score_terms())
    if len(hot_keys := hot_keys.difference(head.index)):
        hot_keys_df = broadcast(spark.createDataFrame(pa.table({"key": hot_keys})))
        hot_entries = _collect_top_entries(
            entries.join(hot_keys_df, "key"), *_score_terms()
        )
        head = pd.concat([head, hot_entries.reindex(hot_keys, fill_value=0)])
    tail_filter = build_bloom_filter(entries.where(~in_head))
    n_buckets = bucket_count(spark, n_tokens + entries.count())
    totals_serializer = VarintSerializer(len(_TOTALS))
    serializers = (
        VarintSerializer(1 + len(_TERMS)),
        VarintSerializer(1 + width),
        totals_serializer,
    )
    bucket_specs = make_bucket_spec(spark, n_buckets, *serializers), make_bucket_spec(
        spark, n_buckets, totals_serializer
    )
    terms = np.vstack([head.to_numpy(np.int64), np.zeros(len(_TERMS), np.int64)]).copy(
        "C"
    )
    return _Scorer(
        width,
        spark.sparkContext.broadcast((head.index, terms)),
        tail_filter,
        *bucket_specs,
    )


def _score_terms() -> list[Column]:
    """Return the terms that each occurrence of an entry contributes to a text's totals.

    A context is counted at the position where it ends, since a token always follows it. A text's
    single end token stands in for the context of its first word.
    """
    terms = [
        col("is_word"),
        rint(when(col("is_word"), log10(col("n") + 1)).otherwise(0.0) / _UNIT),
        rint((zeroifnull("backoff") + zeroifnull("lift")) / _UNIT),
        col("backoff").isNotNull(),
    ]
    return alias_columns(
        {name: term.cast("long") for name, term in zip(_TERMS, terms, strict=True)}
    )


def _collect_top_entries(entries: DataFrame, *columns: Column) -> pd.DataFrame:
    """Collect a bounded set of entries, indexed by key: words by descending count, then n-grams."""
    table = entries.select(
        "key", size("suffixes").alias("depth"), "n", *columns
    ).toArrow()
    table = table.sort_by([("depth", "ascending"), ("n", "descending")])
    return table.drop_columns(["depth", "n"]).to_pandas().set_index("key")


def _row_shuffle_keys(row_ids: np.ndarray) -> np.ndarray:
    return mix64((row_ids // _NEIGHBOURING_ROWS).view(np.uint64))


def _sum_by_row(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(records[:, 0], kind="stable"), axis=0)
    starts, _ = runs(records[:, 0])
    return np.column_stack(
        [records[starts, 0], np.add.reduceat(records[:, 1:], starts)]
    )


def _reduce_totals(contents: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(_sum_by_row(partial_sums).T.copy()), _TOTALS)
        for [partial_sums] in contents
    )
