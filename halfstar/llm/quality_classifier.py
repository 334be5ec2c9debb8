"""A quality classifier that learns passage-level attention from document-level labels.

The model is trained on a bounded sample of the labelled documents. Inference then scores every
passage of every document map-side, without a shuffle. Scores depend only on the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.attention import AttentionModel
from halfstar.llm.passages import N_FEATURES, passage_features
from halfstar.llm.words import iter_text_slices
from halfstar.operators.frames import store

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 100_000

_SCORE_SCHEMA = "score DOUBLE, attention ARRAY<FLOAT>"


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model to ``labels.quality`` on whole documents, sampled by a hash of ``doc_id``.

    The sample is capped at ``max_documents`` and ``max_passages`` to bound training memory. Labels
    other than 0 and 1, or with no matching document, are ignored. Multiple labels for one id are
    resolved by majority vote, and ties are dropped. Documents are deduplicated. With no labels, the
    model scores every text 0.5.
    """
    sample_hash = xxhash64(lit(seed), col("doc_id").cast("long"))
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
        .filter(col("vote") != 0.5)
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_documents)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64(sample_hash, "text").alias("draw"),
            (col("vote") > 0.5).alias("label"),
            "text",
        )
        .distinct()
    )
    bags = store(
        sample.mapInArrow(
            _build_feature_bags,
            "draw BIGINT, label BOOLEAN, size BIGINT, features BINARY",
        )
    )
    bags = bags.filter(col("size") <= max_passages)
    sizes = bags.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    hashes_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_passages
    ]
    cutoff_hash = int(hashes_in_budget[-1]) if len(hashes_in_budget) else None
    train_bags = bags.filter(col("draw") <= lit(cutoff_hash)).toArrow().sort_by("draw")
    features = np.frombuffer(b"".join(train_bags["features"].to_pylist()), np.float32)
    return AttentionModel.fit(
        features.reshape(-1, N_FEATURES),
        train_bags["size"].to_numpy(),
        train_bags["label"].to_numpy(),
        seed,
    )


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the ``attention`` weight of each passage.

    There is one output row per input row, including duplicates and null ids. A null or empty text
    is treated as a single passage with no words, and long texts are not truncated. Empty input
    returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    scored = documents.select("doc_id", _score_text(col("text"), model).alias("judged"))
    return scored.select("doc_id", "judged.*")


def filter_high_quality(
    documents: DataFrame, model: AttentionModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, preserving all columns regardless of name.

    Scoring matches :func:`score_quality`, so duplicate rows are kept or dropped together, and nulls
    in other columns have no effect. Empty input returns no rows.
    """
    return documents.filter(_score_text(col("text"), model)["score"] >= threshold)


def _score_text(text: Column, model: AttentionModel) -> Column:
    def score_slice(texts: pa.Array) -> pa.StructArray:
        features, sizes = passage_features(texts)
        output = model.forward(features, sizes)
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        attention = pa.ListArray.from_arrays(
            offsets, output.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [output.scores, attention], ["score", "attention"]
        )

    @arrow_udf(_SCORE_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([score_slice(batch["text"]) for batch in slices])

    return score_udf(text)


def _build_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        features, sizes = passage_features(batch["text"])
        serialised_bags = [
            bag.tobytes() for bag in np.split(features, lengths_to_offsets(sizes)[1:-1])
        ]
        batch = batch.drop_columns("text").append_column("size", pa.array(sizes))
        yield batch.append_column("features", pa.array(serialised_bags, pa.binary()))
