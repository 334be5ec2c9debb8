"""Internal nodes of a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

An n-gram's context is all but its last word, and its suffix is all but its first. Each frequent
n-gram is a candidate context, whose frequent continuations define a next-word distribution. Their
counts are discounted, and the remaining mass is distributed over all other words in proportion to
their probability given the context's suffix.

A context becomes a state if its distribution diverges significantly from that of its suffix, or if
it is a suffix of a longer state. A word is predicted from the longest state that precedes it.

That prediction is the product of the word's root probability, a backoff weight for each preceding
state, and a lift for each of those states that has the word as a continuation. A text's log
probability is therefore a sum with one term per n-gram, so the tree can be stored as a table and
the terms looked up in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit, log, log10, size, when

from halfstar.operators.frames import store, union_all
from halfstar.operators.lookup import Dimension, join_dimensions

DISCOUNT = 0.75


def build_suffix_tree(
    words_df: DataFrame, sequences_df: DataFrame, denominator: int, min_gain: float
) -> DataFrame:
    """Return rows with each state's log10 ``backoff`` and each continuation's log10 ``lift``.

    Both inputs and the result have ``key``, the count ``n`` and the keys of all ``suffixes``. The
    frequent n-grams in ``sequences_df`` also have their ``context`` key.

    A context is significant if its count times its Kullback-Leibler divergence, which equals its
    log-likelihood gain on the training text, exceeds ``min_gain`` per frequent continuation.
    """
    suffix_counts_df = union_all([words_df, sequences_df]).selectExpr(
        "key AS suffix", "n AS n_suffix"
    )
    continuations_df = sequences_df.withColumn("suffix", element_at("suffixes", -1))
    continuations_df = store(
        join_dimensions(
            continuations_df, Dimension.measure(suffix_counts_df, "suffix")
        ).drop("suffix")
    )

    # A continuation's probability is its mass divided by its context's count, and likewise for its
    # lower-order probability. Sum the masses first so that only context rows need those counts.
    mass = col("n") - DISCOUNT
    lower_order_mass = col("n_suffix") + when(size("suffixes") == 1, 1).otherwise(
        -DISCOUNT
    )
    context_totals_df = continuations_df.groupBy(col("context").alias("key")).agg(
        count("*").alias("n_listed"),
        F.sum(mass).alias("mass"),
        F.sum(lower_order_mass).alias("inherited"),
        F.sum(mass * log(mass / lower_order_mass)).alias("surprise"),
    )
    remaining_mass = col("n") - col("mass")
    scale = col("n_suffix") / col("n")
    backoff = scale * remaining_mass / (col("n_suffix") - col("inherited"))
    gain = col("surprise") + col("mass") * log(scale) + remaining_mass * log(backoff)
    nodes_df = union_all(
        [words_df.withColumn("n_suffix", lit(denominator)), continuations_df]
    )
    contexts_df = nodes_df.join(context_totals_df, "key").select(
        "key",
        "n",
        "suffixes",
        log10(backoff).alias("backoff"),
        log10(scale / backoff).alias("shift"),
        (gain > min_gain * col("n_listed")).alias("passed"),
    )
    contexts_df = store(contexts_df)
    state_keys_df = contexts_df.filter("passed").selectExpr(
        "explode(array_append(suffixes, key)) AS key"
    )
    states_df = store(contexts_df.join(state_keys_df.distinct(), "key", "left_semi"))

    shifts = Dimension.measure(
        states_df.selectExpr("key AS context", "shift"), "context"
    )
    lift = (log10(mass / lower_order_mass) + col("shift")).alias("lift")
    lifts_df = join_dimensions(continuations_df, shifts, how="inner").select(
        "key", "n", "suffixes", lift
    )
    return union_all([states_df.drop("shift", "passed"), lifts_df])
