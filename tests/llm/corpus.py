"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.llm.tables import SCHEMAS
from halfstar.sources.tables import literal_table, table_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id_key text_key row_id key n score weight epoch block position ticket spans names kept"
    " n_words n_replaced removed_spans host path rule part rank owner set_id _salt"
).split() + ["odd.name"]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstvz" for vowel in "aeiouéü"]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with almost no repeated phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def spark_hash(*values: str | tuple[int, int] | None) -> int:
    """Compute Spark's ``xxhash64`` of strings, nulls and ``(integer, byte width)`` pairs."""
    state = 42
    for value in (value for value in values if value is not None):
        is_text = isinstance(value, str)
        data = (
            value.encode()
            if is_text
            else value[0].to_bytes(value[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def make_document_rows(texts: Iterable, source: str | None = "web") -> list[tuple]:
    """Build ``documents`` rows from ``(doc_id, text)`` pairs, or from texts numbered by index."""
    pairs = (
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    )
    return [
        (doc_id, text, "en", source, text and len(text) or 0) for doc_id, text in pairs
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with the schema of the named corpus table."""
    return literal_table(spark, rows, SCHEMAS[name]).repartition(3)


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a ``documents`` DataFrame using :func:`make_document_rows`."""
    return table(spark, "documents", make_document_rows(texts))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, duplicate rows and IDs."""
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "oNE"),
        (
            6,
            "É\u00a0é \U0001f600 \x00 \u2028 ΟΔΟΣ İ e\u0301 <|endoftext|> it's 12\x1c3",
        ),
        (7, generate_text(7, 120_000)),
        (8, "x" * 70_000),
        (9, generate_text(9, 80)),
        (9, generate_text(9, 80)),
        (10, generate_text(10, 70)),
        (10, generate_text(11, 90)),
        (None, generate_text(12, 60)),
        (None, generate_text(10, 70)),
        (-(2**62), "a b c a b c a b c a b c a b c\nline\nline\n \n \nline\r"),
    ]
    return [
        *make_document_rows(texts),
        (13, generate_text(13, 50), None, None, None),
        (None,) * 5,
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with the value 'mine'."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write each table's rows as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        arrow_table = literal_table(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows from ``data_dir`` without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``data_dir``, with a ``crc32`` UDF registered."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(statement).to_arrow_table()
