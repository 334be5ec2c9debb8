"""Mix sources into a token budget by temperature sampling, using only built-in Spark functions.

A source's weight is its token share raised to an exponent: 1 keeps the natural proportions, and 0
weights all sources equally. The exponent is found by bisection to meet a target entropy or a
repetition limit.

Each source is hashed into blocks, and every epoch reads the blocks in a new permutation until the
source's budget is exhausted. The permutations are defined by hash order, so the whole schedule
reduces to one cutoff per source. Documents look up that cutoff and need no shuffle of their own.
"""

import math
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.columns import WORD_PATTERN, pack_rows, text_or_empty, unpack_rows
from halfstar.operators.frames import store, store_with_metrics, sum_by
from halfstar.operators.lookup import Dimension, join_dimensions

# A single aggregation over the sources evaluates every midpoint reachable in this many bisections.
_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 3
# Running totals are computed at two levels: across 2**10 hash ranges, and within a range.
_RANGE_SHIFT = 64 - 10
_ROW_BITS = 33


@dataclass(frozen=True)
class MixtureSettings:
    """Targets and limits for source mixing.

    The weights are flattened until their entropy, as a fraction of the uniform entropy, reaches
    ``target_entropy``, but never so far that a source is read more than ``max_epochs`` times.
    Either may be None. ``budget`` is the target token count and defaults to the corpus size.
    """

    target_entropy: float | None = 0.98
    max_epochs: float | None = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if self.target_entropy is not None and not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "block_tokens must be positive, and budget must not be negative"
            )


def mix_sources(
    documents: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    tokens: Column | None = None,
    report: bool = True,
) -> DataFrame:
    """Resample the documents, emitting each row once per time it is sampled (possibly zero).

    ``tokens`` gives a row's length and defaults to its word count. Each source meets its budget to
    within half a document. If ``report`` is true, ``epoch`` (zero-based), ``block``, ``position``
    and the source's ``weight`` are added, replacing any existing columns with those names. Sorting
    by ``position`` interleaves the sources evenly, block by block. If ``report`` is false, the rows
    are returned in that order.

    Rows with no tokens, such as those with a null or empty text, are dropped. Empty input gives
    empty output. Long texts are never truncated. A null source is treated as its own source. Rows
    with the same ``doc_id`` and ``text`` all count, and are sampled or skipped together. Raises
    ValueError if the budget exceeds ``max_epochs`` times the corpus size.
    """
    doc_hash = xxhash64(lit(mixture.seed), "doc_id", "text").alias("ticket")
    has_tokens = col("text").rlike(WORD_PATTERN) if tokens is None else tokens > 0
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    documents = documents.filter(has_tokens)
    token_counts = store(
        documents.select("source", doc_hash, tokens.cast("long").alias("n_tokens"))
    )
    schedule = _build_epoch_schedule(
        token_counts, source_weights(token_counts, mixture), mixture
    )

    rows = join_dimensions(
        pack_rows(documents, "source", doc_hash),
        schedule,
        how="inner",
        skewed_like=token_counts,
    )
    sort_key = struct(_block_order_hash(col("full_epochs")).alias("turn"), "ticket")
    cutoff = struct(col("last_turn").alias("turn"), col("last_ticket").alias("ticket"))
    n_copies = col("full_epochs") + when(sort_key <= cutoff, 1).otherwise(0)
    epochs = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    report_columns = {
        "epoch": col("epoch"),
        "block": _block_id(),
        "position": (col("epoch") + _block_order_hash(col("epoch")) / 2.0**64 + 0.5)
        / col("epochs"),
        "weight": col("weight"),
    }
    rows = rows.withColumn("epoch", explode(epochs))
    if report:
        return unpack_rows(rows, **report_columns)
    # Salt the sort key with the input partition id so that heavily duplicated rows can be split.
    rows = rows.withColumn("origin", spark_partition_id())
    return unpack_rows(rows.orderBy(report_columns["position"], "ticket", "origin"))


def stored_position(table: DataFrame) -> Column:
    """Return a sort key that restores the order in which Spark wrote a Parquet table's rows.

    Spark reads files back in order of size, so a sorted table needs this key to stay sorted. If the
    table is not file-backed, its rows are numbered in their current order.
    """
    try:
        metadata = table.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    part_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return shiftleft(zeroifnull(part_number), _ROW_BITS) + metadata["row_index"]


def source_weights(
    token_counts: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return ``source``, ``n_tokens``, ``exponent``, ``weight`` and token ``budget`` per source.

    ``token_counts`` may have any number of rows per ``source``, each with a positive ``n_tokens``.
    """
    sources, metrics = store_with_metrics(
        sum_by(token_counts, ["source"], "n_tokens"),
        n=count("*"),
        tokens=F.sum("n_tokens"),
    )
    total = metrics["tokens"] or 0
    budget = total if mixture.budget is None else mixture.budget
    if total and mixture.max_epochs is not None and budget > mixture.max_epochs * total:
        raise ValueError(
            f"{total} tokens cannot fill {budget} in {mixture.max_epochs} epochs"
        )
    exponent, norm = (
        (1.0, total) if metrics["n"] < 2 else _bisect_exponent(sources, mixture, budget)
    )
    weight = F.pow("n_tokens", exponent) / norm
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _bisect_exponent(
    sources: DataFrame, mixture: MixtureSettings, budget: int
) -> tuple[float, float]:
    """Return the exponent and its normalising constant, the sum of ``n_tokens ** exponent``.

    Entropy and repetition both increase as the exponent decreases. The search converges on the
    point where the first of them reaches its bound, and picks the side within the repetition limit.
    """
    target_entropy = (
        math.inf if mixture.target_entropy is None else mixture.target_entropy
    )
    max_epochs = math.inf if mixture.max_epochs is None else mixture.max_epochs
    raw_weight = F.pow("n_tokens", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    aggregates = [
        F.sum(raw_weight).alias("norm"),
        (entropy / log(count("*")) >= target_entropy).alias("flat_enough"),
        (
            F.max(raw_weight / col("n_tokens")) * budget / F.sum(raw_weight)
            > max_epochs
        ).alias("repetitive"),
    ]
    low = 0.0
    high = 1.0
    steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        grid = sources.withColumn("step", explode(sequence(lit(0), lit(steps))))
        grid = grid.withColumn("exponent", low + (high - low) * col("step") / steps)
        points = sorted(grid.groupBy("exponent").agg(*aggregates).collect())
        n_past_bound = sum(point.flat_enough or point.repetitive for point in points)
        below = points[max(n_past_bound - 1, 0)]
        above = points[min(n_past_bound, steps)]
        low, high = below.exponent, above.exponent
        if low == high:
            break
    chosen = above if below.repetitive else below
    return chosen.exponent, chosen.norm


def _build_epoch_schedule(
    token_counts: DataFrame, weights: DataFrame, mixture: MixtureSettings
) -> Dimension:
    """Compute each source's number of full epochs and the cutoff for its final, partial epoch.

    The cutoff is a block order hash (``last_turn``) and a document hash (``last_ticket``). Nulls
    sort first, so a null in either means "before the first block" or "before the first document".
    """
    plan = Dimension.store(
        weights.select(
            "source",
            "weight",
            (col("budget") / col("n_tokens")).alias("epochs"),
            expr("CAST(budget DIV n_tokens AS INT)").alias("full_epochs"),
            (col("budget") % col("n_tokens")).alias("remainder"),
            ceil(col("n_tokens") / mixture.block_tokens).alias("n_blocks"),
        ),
        "source",
    )
    docs = join_dimensions(token_counts, plan).withColumn(
        "turn", _block_order_hash(col("full_epochs"))
    )
    blocks = store(sum_by(docs, ["source", "remainder", "turn"], "n_tokens"))
    blocks = blocks.withColumn("stretch", shiftright("turn", _RANGE_SHIFT))
    last_range = _find_budget_cutoff(blocks, "stretch")
    last_block = _find_budget_cutoff(
        join_dimensions(blocks.drop("remainder"), last_range, how="inner"), "turn"
    )
    last_block_docs = join_dimensions(
        docs.select("source", "turn", "ticket", "n_tokens"), last_block, how="inner"
    )
    last_block_docs = _subtract_preceding_tokens(
        sum_by(last_block_docs, ["source", "remainder", "turn", "ticket"], "n_tokens"),
        "ticket",
    )
    at_least_half_fits = 2 * col("remainder") >= col("n_tokens")
    cutoffs = last_block_docs.groupBy("source").agg(
        F.max("turn").alias("last_turn"),
        F.max(when(at_least_half_fits, col("ticket"))).alias("last_ticket"),
    )
    return Dimension.store(
        join_dimensions(plan.frame, Dimension.store(cutoffs, "source")), "source"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> Dimension:
    """Find each source's ``order_col`` value where ``remainder`` runs out, and the budget left for it."""
    remaining = _subtract_preceding_tokens(
        sum_by(df, ["source", "remainder", order_col], "n_tokens"), order_col
    )
    cutoffs = remaining.filter(col("remainder").between(1, col("n_tokens")))
    return Dimension.store(cutoffs.drop("n_tokens"), "source", order_col)


def _subtract_preceding_tokens(df: DataFrame, order_col: str) -> DataFrame:
    """Subtract the tokens of all preceding rows in the same source from each row's ``remainder``."""
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy(order_col)
    )
    return df.withColumn(
        "remainder", col("remainder") - running_total + col("n_tokens")
    )


def _block_id() -> Column:
    return pmod("ticket", "n_blocks")


def _block_order_hash(epoch: Column) -> Column:
    """Return the hash that determines the order of a row's block within an epoch."""
    return xxhash64("source", epoch, _block_id())
