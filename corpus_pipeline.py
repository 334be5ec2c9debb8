"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the previous stage's full output. That output is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor does not recompute earlier stages.

All stages process texts without truncation and return empty output for empty input. All but the
last preserve the input columns exactly, regardless of their names. Stages that run Python code set
the recommended Arrow batch size on the session, unless one is already configured.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import bpe
from halfstar.llm.jaccard_join import drop_near_duplicates
from halfstar.llm.mixing import mix_sources, stored_position
from halfstar.llm.pii import replace_pii
from halfstar.llm.quality_classifier import filter_high_quality
from halfstar.llm.queries import (
    TOKENIZER_FILE,
    train_quality_classifier,
    get_surrogate_key,
)
from halfstar.llm.tables import read_corpus_table
from halfstar.operators.frames import release, store, temporary_tables
from halfstar.session import limit_arrow_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the folder's ``labels`` table.

    Only the text is scored, so duplicates get the same result, even with null ids. A null text is
    scored as an empty one, and the threshold is inclusive.
    """
    limit_arrow_batches(spark)
    return filter_high_quality(docs, train_quality_classifier(docs, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    Documents are linked if they share at least 80% of their five-word shingles. Null ids sort last,
    and one copy of a duplicated row is kept. Null and empty texts are never clustered.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values.

    No rows are dropped, and duplicates get the same replacements. Null and empty texts are
    unchanged.
    """
    return replace_pii(docs, get_surrogate_key(spark), report=False)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to equal word counts, in training order.

    Null and empty texts are dropped. A null source is treated as its own source, and duplicate rows
    are adjacent in the output.
    """
    return mix_sources(docs, report=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``position`` for each stored mix row.

    Rows come in contiguous chunks of the mix; ``position`` gives the global order. Duplicate rows
    and rows with a null id each produce an output row, and a null text has no tokens.
    """
    limit_arrow_batches(spark)
    indexed_df = docs.select("doc_id", "text", stored_position(docs).alias("position"))
    tokens = bpe.encode(
        indexed_df, bpe.read_tokenizer(TOKENIZER_FILE), keys=("doc_id", "position")
    )
    return tokens.select("doc_id", "n_tokens", "token_ids", "position")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each),
    ("pii", pseudonymise),
    ("source_mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder.

    Each stage's temporary tables and input are released as soon as its output is checkpointed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        with temporary_tables(spark) as retain:
            input_df, docs = docs, retain(store(stage(spark, docs, sf_dir)))
        release(input_df)
    return STAGES[-1][1](spark, docs, sf_dir)
