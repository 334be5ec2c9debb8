"""Group rare spelling variants of a word under its canonical form.

Words are counted, and the distinct ones are searched for neighbours at edit distance 1. Each length
is searched together with the next shorter one, using k-d trees of letter counts (``letter_tree``).

When a pair of lengths has too many words for one tree, the range of possible edit positions is
split in half. Neighbours agree on all letters outside that span, so hashing those letters assigns
them to the same tree. A group that is still too large, for example when a third of all words share
a prefix, is split again.

Every neighbour pair is found exactly once. Tasks emit only a count and a best neighbour per word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.columns import lower_ascii
from halfstar.llm.letter_tree import find_near_pairs
from halfstar.operators.frames import store, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.session import get_shuffle_partitions

# Regex character class body covering ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
WORDS_PER_TREE = 2**13

# Long words get extra weight when sizing trees, capped so that one word never fills a tree.
_LETTERS_PER_WEIGHT_UNIT = 64
_MAX_WORD_WEIGHT = 64


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping words with at least ``min_length`` code points and ``min_count`` uses.

    A neighbour can be a word's canonical form if it occurs at least ``dominance`` times as often.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("min_length must be positive, and dominance above 1")


def extract_words(
    documents_df: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, with A to Z lowercased.

    Texts are never truncated, and null or empty texts yield no rows. Duplicate rows and rows with a
    null ID are included. Other columns are not read.
    """
    matches = regexp_extract_all(
        "text", lit(f"(?<![{letters}])[{letters}]{{{min_length},}}+"), 0
    )
    words_df = documents_df.select("doc_id", explode(matches).alias("word"))
    return words_df.withColumn("word", lower_ascii(col("word")))


def group_spelling_variants(
    occurrences_df: DataFrame,
    config: SpellingConfig = SpellingConfig(),
    words_per_tree: int = WORDS_PER_TREE,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per distinct ``word``.

    ``n`` is the word's row count, and ``n_near`` is the number of words that differ from it by one
    inserted, deleted or substituted code point. The most frequent neighbour, with ties broken by
    code-point order, is its ``form`` if it meets the dominance ratio; otherwise ``form`` and its
    count ``form_n`` are null. ``root`` is the end of the chain of forms, possibly the word itself.

    Null and empty words are dropped, there is no maximum word length, and empty input yields no
    rows. Other columns are not read. ``words_per_tree`` affects the plan but not the result.
    """
    eligible_df = occurrences_df.select("word").filter(
        F.length("word") >= config.min_length
    )
    counts_df = eligible_df.groupBy("word").agg(count("*").alias("n"))
    words_df = store(counts_df.filter(col("n") >= config.min_count))

    neighbour = struct((-col("best_n")).alias("rarity"), "best")
    merged = union_all([words_df, _find_neighbours(words_df, words_per_tree)]).groupBy(
        "word"
    )
    merged = merged.agg(
        F.max("n").alias("n"),
        zeroifnull(F.sum("n_near")).alias("n_near"),
        F.min(when(col("best").isNotNull(), neighbour)).alias("top"),
    )
    is_dominant = -col("top.rarity") >= config.dominance * col("n")
    form_columns = {"form": col("top.best"), "form_n": -col("top.rarity")}
    forms_df = merged.withColumns(
        {name: when(is_dominant, value) for name, value in form_columns.items()}
    )
    forms_df = store(forms_df.drop("top"))
    root = coalesce("root", "word").alias("root")
    return join_dimensions(forms_df, _resolve_roots(forms_df)).select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _find_neighbours(words_df: DataFrame, words_per_tree: int) -> DataFrame:
    """Return ``n_near``, ``best`` and ``best_n`` per ``word`` and tree where it has neighbours."""
    groups_df = _build_candidate_groups(words_df, words_per_tree)
    n_trees = ceil(F.sum(_word_weight(words_per_tree)) / words_per_tree).alias(
        "n_trees"
    )
    tree_counts = Dimension.store(groups_df.groupBy("length").agg(n_trees), "length")
    assigned_df = join_dimensions(groups_df, tree_counts).withColumn(
        "tree", pmod("group", "n_trees")
    )
    partitioned_df = assigned_df.repartition(
        get_shuffle_partitions(words_df.sparkSession), "length", "tree"
    )
    schema = "word STRING, n_near BIGINT, best STRING, best_n BIGINT"
    return (
        partitioned_df.drop("n_trees")
        .groupBy("length", "tree")
        .applyInArrow(_find_neighbours_in_group, schema)
    )


def _build_candidate_groups(words_df: DataFrame, words_per_tree: int) -> DataFrame:
    """Return one row per word and candidate ``group`` in which it may have a neighbour.

    A group holds words of ``length`` and ``length - 1`` that agree outside positions
    ``[start, stop)``. When that span is one position, the alphabet size bounds the group size.
    """
    length = col("length")
    start = col("start")
    stop = col("stop")
    group_key = xxhash64(
        length, start, stop, F.left("word", start), F.right("word", length - stop)
    )
    middle = shiftright(start + stop, 1)
    halves = array(
        struct(start, middle.alias("stop")), struct(middle.alias("start"), stop)
    )
    lengths = explode(array(F.length("word"), F.length("word") + 1))
    pending_df = words_df.withColumn("length", lengths).withColumns(
        {"start": lit(0), "stop": length}
    )
    completed_dfs = []
    while True:
        pending_df = pending_df.withColumn("group", group_key)
        sizes = pending_df.filter(stop - start > 1).groupBy("group")
        sizes = sizes.agg(F.sum(_word_weight(words_per_tree)).alias("weight"))
        oversized_groups = Dimension.store(
            sizes.filter(col("weight") > words_per_tree), "group"
        )
        if not oversized_groups.size:
            return union_all([*completed_dfs, pending_df])
        flagged_df = store(
            join_dimensions(pending_df, oversized_groups.counted("weight"))
        )
        completed_dfs.append(flagged_df.filter("weight IS NULL").drop("weight"))
        pending_df = flagged_df.dropna(subset="weight").select(
            "word", "n", length, inline(halves)
        )


def _word_weight(words_per_tree: int) -> Column:
    max_weight = max(1, min(_MAX_WORD_WEIGHT, words_per_tree // _MAX_WORD_WEIGHT))
    return least(ceil(col("length") / _LETTERS_PER_WEIGHT_UNIT), lit(max_weight))


def _find_neighbours_in_group(members: pa.Table) -> pa.Table:
    """Find neighbours, counting a pair only in the group whose span has its first difference."""
    members = members.sort_by([("n", "descending"), ("word", "ascending")])
    group, start, stop = (
        members[name].to_numpy() for name in ("group", "start", "stop")
    )
    words = members["word"].combine_chunks()
    length = members["length"][0].as_py()
    n_near = np.zeros(len(words), np.int64)
    best_idx = np.full(len(words), len(words))
    for left, right, edit_position in find_near_pairs(words, length, group):
        in_span = (start[left] <= edit_position) & (edit_position < stop[left])
        for word_idx, neighbour_idx in (
            (left[in_span], right[in_span]),
            (right[in_span], left[in_span]),
        ):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbour_idx)
    matched_idx = np.flatnonzero(n_near)
    best_columns = {
        "best": words.take(best_idx[matched_idx]),
        "best_n": members["n"].take(best_idx[matched_idx]),
    }
    return pa.table(
        {"word": words.take(matched_idx), "n_near": n_near[matched_idx], **best_columns}
    )


def _resolve_roots(forms_df: DataFrame) -> Dimension:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each pass."""
    roots = Dimension.store(
        forms_df.selectExpr("word", "form AS root").dropna(), "word"
    )
    while True:
        next_df = join_dimensions(
            roots.frame, roots.renamed(root="further").renamed(word="root")
        )
        next_df = next_df.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = Dimension.store(next_df, "word", moved=count_if("moved")).select("root")
        if not roots.observed["moved"]:
            return roots
