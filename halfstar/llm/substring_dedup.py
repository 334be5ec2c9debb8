"""Deduplicate passages across a corpus using content-defined chunking.

Each text is split into small chunks at content-defined boundaries. Chunks are grouped by digest,
and all but the first occurrence of each digest are repeats. Only sufficiently long runs of repeats
are removed, so common phrases are preserved.

Each digest is shuffled once per block of texts, however often it occurs in that block, so even a
passage shared by a third of all documents does not cause task skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from halfstar.llm.arrays import mix64, coalesce_arrays, runs
from halfstar.llm.buckets import (
    RECORDS_PER_BLOCK,
    StructSerializer,
    bucket_count,
    make_bucket_spec,
    build_records,
    reduce_buckets,
)
from halfstar.llm.chunking import EDGE_WORDS, split_into_chunks
from halfstar.llm.columns import (
    ROW_KEY,
    pack_rows,
    let,
    row_key_columns,
    unpack_rows_with_text,
)
from halfstar.llm.sieve import bloom_filter_condition
from halfstar.llm.words import Words, iter_text_slices
from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Dimension, join_dimensions

PASSAGE_WORDS = 50

_CHUNK_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("id_key", "<i8"),
        ("text_key", "<i4"),
        ("start", "<i4"),
        ("length", "i1"),
        ("repeat", "?"),
    ]
)
_REPEAT_SCHEMA = "id_key BIGINT, text_key INT, start INT, length TINYINT"
_BYTES_PER_CHUNK = 25


def remove_repeated_passages(
    documents_df: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_removed_words`` and ``removed_spans``.

    The first occurrence of a passage, by ``doc_id`` and then position, is kept. Every later
    occurrence of at least ``passage_words`` words, in the same text or another, is removed, except
    possibly for a few words at each end. Repeats shorter than ``passage_words - EDGE_WORDS`` words
    are never removed. Spans are zero-based word ranges ``[start, end)``.

    All rows are returned. Null and empty texts are unchanged, and a fully repeated text becomes
    empty. Null IDs sort last. Rows with the same ID and text count as one document and get the same
    result; different texts with the same ID are ordered by hash. ``n_chars`` is updated for changed
    texts, the two new columns overwrite any with the same names, and all other columns pass
    through. Long texts are searched in full, and empty input yields no rows.
    """
    spans = Dimension.store(
        find_repeated_spans(documents_df, passage_words), *ROW_KEY, n=count("*")
    )
    keyed_df = pack_rows(documents_df, *row_key_columns())
    is_candidate = bloom_filter_condition(spans, spans.observed["n"])
    result_df = join_dimensions(keyed_df.where(is_candidate), spans)
    affected_text = when(col("spans").isNotNull(), col("row.text"))
    remove_spans_udf = arrow_udf(_remove_spans, "string")
    result_df = result_df.withColumn(
        "text", coalesce(remove_spans_udf(affected_text, "spans"), "row.text")
    )
    result_df = union_all(
        [result_df, keyed_df.where(~is_candidate).select("row", "row.text")]
    )
    removed_spans = coalesce(
        "spans", array().cast(spans.frame.schema["spans"].dataType)
    )
    n_removed = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpack_rows_with_text(
        result_df, n_removed_words=n_removed.cast("long"), removed_spans=removed_spans
    )


def find_repeated_spans(
    documents_df: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return ``ROW_KEY`` and the ``spans`` to remove for each document that has any."""
    if passage_words <= EDGE_WORDS:
        raise ValueError(f"passage_words must be over {EDGE_WORDS}")
    chunk = struct("start", (col("start") + col("length")).alias("end"))
    chunks_df = (
        _find_repeated_chunks(documents_df)
        .groupBy(*ROW_KEY)
        .agg(collect_set(chunk).alias("chunks"))
    )
    spans = F.filter(
        let(sort_array("chunks"), _merge_adjacent_chunks),
        lambda span: span["end"] - span["start"] >= passage_words - EDGE_WORDS,
    )
    non_empty_spans = F.filter(array(spans), lambda doc_spans: size(doc_spans) > 0)
    return chunks_df.select(*ROW_KEY, explode(non_empty_spans).alias("spans"))


def _find_repeated_chunks(documents_df: DataFrame) -> DataFrame:
    n_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    spark = documents_df.sparkSession
    buckets = make_bucket_spec(
        spark,
        bucket_count(spark, n_bytes / _BYTES_PER_CHUNK),
        StructSerializer(_CHUNK_DTYPE),
    )

    def emit_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunks in coalesce_arrays(
            map(_build_chunk_records, iter_text_slices(batches)), RECORDS_PER_BLOCK
        ):
            chunks = _mark_repeats(chunks)
            # Known repeats no longer need a digest and can go to any bucket.
            doc_hashes = mix64(
                chunks["id_key"].view(np.uint64) + chunks["text_key"].astype(np.uint64)
            )
            keys = np.where(chunks["repeat"], doc_hashes, chunks["digest"])
            chunks["digest"][chunks["repeat"]] = 0
            yield keys, chunks

    def reduce_bucket(chunks: np.ndarray) -> dict[str, np.ndarray]:
        marked = _mark_repeats(chunks[~chunks["repeat"]])
        repeats = np.concatenate([chunks[chunks["repeat"]], marked[marked["repeat"]]])
        return {name: repeats[name].copy() for name in (*ROW_KEY, "start", "length")}

    keyed_df = documents_df.select(*row_key_columns(), "text")
    return reduce_buckets(keyed_df, buckets, emit_chunks, reduce_bucket, _REPEAT_SCHEMA)


def _build_chunk_records(rows: pa.RecordBatch) -> np.ndarray:
    chunks = split_into_chunks(Words.of(rows["text"]))
    keys = {name: rows[name].to_numpy()[chunks.text] for name in ROW_KEY}
    return build_records(
        _CHUNK_DTYPE,
        digest=chunks.digest,
        start=chunks.start,
        length=chunks.length,
        **keys,
    )


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each digest, and deduplicate records by position."""
    is_shared = pd.Index(chunks["digest"]).duplicated(keep=False)
    shared, sort_keys = chunks[is_shared], ("digest", *ROW_KEY, "start")
    shared = shared[np.lexsort([shared[name] for name in reversed(sort_keys)])]
    shared = shared[runs(*(shared[name] for name in sort_keys))[0]]
    shared["repeat"][1:] = shared["digest"][1:] == shared["digest"][:-1]
    return np.concatenate([chunks[~is_shared], shared])


def _merge_adjacent_chunks(chunks: Column) -> Column:
    """Merge sorted chunks into contiguous spans."""
    first_chunks = F.filter(
        chunks, lambda c, i: ~c["start"].eqNullSafe(get(chunks, i - 1)["end"])
    )
    last_chunks = F.filter(
        chunks, lambda c, i: ~c["end"].eqNullSafe(get(chunks, i + 1)["start"])
    )
    return zip_with(
        first_chunks,
        last_chunks,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace. Return null where ``spans`` is null."""
    cleaned_texts: list[bytes | None] = []
    for batch in iter_text_slices([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words.of(batch["text"])
        for row, row_spans in enumerate(batch["spans"].to_pylist()):
            if row_spans is None:
                cleaned_texts.append(None)
                continue
            begin, end = words.text_offsets[row : row + 2]
            word_offsets = np.append(
                words.starts[words.offsets[row] : words.offsets[row + 1]], end
            )
            boundaries = [
                begin,
                *(
                    word_offsets[span[field]]
                    for span in row_spans
                    for field in ("start", "end")
                ),
                end,
            ]
            cleaned_texts.append(
                b"".join(
                    words.data[a:b]
                    for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
                )
            )
    return pa.array(cleaned_texts, pa.binary()).cast(pa.string())
