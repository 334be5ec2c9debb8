"""Queries that run the corpus operators with production settings on a data directory's tables.

Where a result, or its model-independent columns, can be expressed in SQL, the constant next to the
query holds a DuckDB reference implementation that is not designed to scale. Tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, size

from halfstar.llm import bpe, byte_bpe
from halfstar.llm.attention import AttentionModel
from halfstar.llm.columns import in_fold
from halfstar.llm.jaccard_join import jaccard_join
from halfstar.llm.language_model import fit_language_model, score_texts
from halfstar.llm.mixing import mix_sources
from halfstar.llm.nearest_neighbours import build_index, search
from halfstar.llm.pii import replace_pii
from halfstar.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from halfstar.llm.quality_rules import assess_quality
from halfstar.llm.shingles import Similarity
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from halfstar.sources.tables import literal_table

NEAR_DUPLICATE_SIMILARITY = Similarity(width=4, percent=85)
TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# (number of folds, index of the held-out fold)
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (7, 2)
QUERY_ID_STRIDE = 100

SURROGATE_KEY_SETTING = "spark.halfstar.surrogate.secret"
# This key is public, so use it only for testing. Set a secret key before releasing a corpus.
TRIAL_SURROGATE_KEY = "halfstar trial key"


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT place, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS first
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT place,
           list(word) OVER (PARTITION BY place ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY first <= greatest(n - 4, 0)),
sets AS MATERIALIZED (
    SELECT place, doc_id, count(shingle) AS n
    FROM texts LEFT JOIN shingles USING (place) GROUP BY ALL),
postings AS (FROM shingles JOIN sets USING (place)),
links AS MATERIALIZED (
    SELECT a.place, b.place AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.place <> b.place GROUP BY a.place, b.place, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(place, id) AS (
    SELECT place, doc_id FROM sets
    UNION SELECT other, id FROM reached JOIN links USING (place))
SELECT doc_id, n AS n_shingles,
       (SELECT min(id) FROM reached WHERE reached.place = sets.place) AS component_id,
       (SELECT count(*) FROM links WHERE links.place = sets.place) AS n_links
FROM sets
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, bpe.read_tokenizer(TOKENIZER_FILE)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(documents, byte_bpe.read_ranks(RANK_FILE)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule; unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(action, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, rule, coalesce(action, 'allow') AS verdict
FROM urls u LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, action FROM rules r
    WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding with ``vec_id % QUERY_ID_STRIDE == 0``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        documents, train_quality_classifier(documents, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the long passages that occur earlier in the corpus."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document order of a corpus-sized data mix that downweights large sources."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "weight", "epoch", "block", "position")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS MATERIALIZED (
    SELECT place, doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY place, doc_id, held_out, n
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    detail_columns = ["outliers", "n_capitals", "n_lines"]
    return assessed.select(
        *(name for name in assessed.columns if name not in detail_columns),
        *detail_columns,
    )


TEXT_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT place, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts),
windows AS (
    SELECT place, first,
           list(word) OVER (PARTITION BY place ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM words QUALIFY len(phrase) = 8),
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1),
covered AS (
    SELECT place, count(DISTINCT first + step) AS n
    FROM repeats, range(8) steps(step) GROUP BY place)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (place)
"""


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII and secrets replaced by surrogates."""
    pseudonymised = replace_pii(
        read_corpus_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "pii_kinds")


def train_quality_classifier(documents: DataFrame, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def get_surrogate_key(spark: SparkSession) -> str:
    """Read ``SURROGATE_KEY_SETTING`` from the session config, defaulting to the trial key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
