"""Repair conversation structure with minimum-cost edits.

Spark sorts the turns, flags their faults and encodes each conversation as a string of symbols. Only
those strings are sent to Python, where each batch shares one grammar and its transfer matrices
(``grammar``, ``turn_edits``). Spark then applies the edits to the turns.

A conversation too long for one row is split into segments that can be distributed across tasks.
Their matrices are multiplied in a tree reduction with bounded fan-in, and the optimal states are
propagated back down the tree. The result is the same as for the unsplit conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    bool_or,
    char,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    position,
    regexp_count,
    right,
    row_number,
    rtrim,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_subtract,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from halfstar.llm import turn_edits
from halfstar.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    TRUNCATED,
    EditCosts,
    TurnEditor,
)
from halfstar.operators.frames import (
    alias_columns,
    store,
    store_with_metrics,
    union_all,
)
from halfstar.operators.lookup import Dimension, join_dimensions

# Size budget per segment. A turn's size is its byte length plus a fixed overhead.
SEGMENT_LOAD = 2**22
TURN_LOAD = 2**9
# A task multiplies the matrices of at most 2**FAN_IN_BITS segments.
FAN_IN_BITS = 16

_SPACES = " \t\n\x0b\x0c\r"
_ORDER = ("turn", "role", "text")
_TOTALS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "cost")
_EDITS_TYPE = (
    "STRUCT<cost: BIGINT, steps: ARRAY<ARRAY<STRUCT<edit: STRING, role: STRING>>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Edited conversations: ``whole`` has single-row ones, ``long`` the segments of split ones."""

    whole: DataFrame
    long: DataFrame | None

    def steps(self) -> DataFrame:
        """Return one row per original or inserted turn, sequenced by ``segment`` and ``step``.

        Each row also has ``conv_id``, the one-letter ``edit`` code, the original ``turn`` number
        and ``fault`` (both null for an insertion), and the resulting ``role`` and ``text``.
        """
        segments = (
            self.whole if self.long is None else union_all([self.whole, self.long])
        )
        steps = segments.select(
            "conv_id", "segment", posexplode("steps").alias("step", "edited")
        )
        return steps.select("conv_id", "segment", "step", "edited.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations, which are the :meth:`steps` excluding deletions."""
        return self.steps().filter(col("edit") != DELETE)

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` summarising the faults found and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn. ``illegal`` counts
        role transitions other than system to user, user to assistant, or assistant to user.
        ``blank``, ``duplicate`` and ``truncated`` count faults. ``cost`` is the total edit cost and
        ``audit`` holds the edit codes. ``repaired_sha256`` is the digest of the ``role:text``
        lines. Hashing is sequential, so each long conversation is streamed through a single task.
        """
        digest = sha2(coalesce("transcript", lit("")), 256)
        summaries = [
            _summarise_segments(self.whole).withColumn("repaired_sha256", digest)
        ]
        if self.long is not None:
            summaries.append(_merge_summaries(_summarise_segments(self.long)))
        n_illegal = regexp_count("initials", lit("(?!su|ua|au).(?=.)")).cast("long")
        counts = (
            "gaps",
            BLANK,
            DUPLICATE,
            TRUNCATED,
            n_illegal.alias("illegal"),
            "cost",
        )
        return union_all(summaries).select(
            "conv_id", *counts, "audit", "repaired_sha256"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_load: int = SEGMENT_LOAD
) -> RepairResult:
    """Edit each ``conv_id`` to be empty, or an optional system turn plus user/assistant pairs.

    Each turn is kept, relabelled as user or assistant, or deleted, and empty turns may be inserted.
    Ties between minimum-cost repairs are broken by the lexicographic order of their edit codes.
    Roles are identified by their first letter.

    Only a turn's first matching fault is recorded: blank if it has no words, duplicate if its
    ``role`` and ``text`` occur earlier, or truncated unless it ends in '.', '!' or '?'. Blank and
    duplicate turns are always deleted.

    Rows are ordered by ``turn``, then role and text, with nulls first. Null text is blank, a null
    role is invalid, a repeated row is a duplicate, and all rows with a null id form one
    conversation. Texts and conversations may have any length. Empty input gives empty output, and
    other columns are ignored. ``segment_load`` affects the query plan but not the result.
    """
    editor = TurnEditor(costs)
    size = TURN_LOAD + octet_length(concat_ws("", "role", "text"))
    rows = turns.select(
        "conv_id", col("turn").cast("long"), "role", "text", size.alias("load")
    )
    conv_sizes = rows.groupBy("conv_id").agg(F.sum("load").alias("total"))
    long_convs = Dimension.store(
        conv_sizes.filter(col("total") > segment_load), "conv_id"
    )
    if not long_convs.size:
        return RepairResult(_edit_segments(_as_single_segments(rows), editor), None)
    short_rows, long_rows = (
        join_dimensions(rows, long_convs.counted("total"), how=how)
        for how in ("left_anti", "left_semi")
    )
    segments = _with_boundary_states(
        _split_into_segments(long_rows, segment_load), editor
    )
    return RepairResult(
        _edit_segments(_as_single_segments(short_rows), editor),
        store(_edit_segments(segments, editor)),
    )


def _as_single_segments(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = rows.repartition("conv_id").withColumn(
        "is_repeat", row_number().over(window) > 1
    )
    states = dict.fromkeys(("entry", "exit"), lit(turn_edits.START))
    segments = flagged.groupBy("conv_id").agg(_collect_sorted_turns())
    return segments.withColumns(
        {"segment": lit(0).cast("long"), "closes": lit(True), **states}
    )


def _split_into_segments(rows: DataFrame, segment_load: int) -> DataFrame:
    """Group consecutive ``turns`` under a sortable ``segment`` id; ``closes`` flags the last."""
    sort_keys = ("conv_id", *_ORDER, "origin")
    partitioned = rows.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    content_hash = unhex(sha2(to_json(struct("role", "text")), 256))
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    row_id = monotonically_increasing_id()
    ordered = store(ordered.withColumns({"place": row_id, "content": content_hash}))
    content_stats = ordered.groupBy("conv_id", "content").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicates = Dimension.store(
        content_stats.filter("copies > 1"), "conv_id", "content"
    )
    last_rows = Dimension.store(
        ordered.groupBy("conv_id").agg(F.max("place").alias("last")), "conv_id"
    )

    block_id = expr(f"place DIV {max(1, segment_load // TURN_LOAD)}")
    flagged = join_dimensions(ordered, duplicates, last_rows).withColumns(
        {
            "is_repeat": coalesce(col("place") > col("first"), lit(False)),
            "stretch": block_id,
        }
    )
    running_size = F.sum("load").over(
        Window.partitionBy("conv_id", "stretch").orderBy("place")
    )
    binned = flagged.withColumn(
        "part", floor((running_size - col("load")) / segment_load)
    )
    is_last = bool_or(col("place") == col("last")).alias("closes")
    segments = binned.groupBy("conv_id", "stretch", "part")
    return segments.agg(
        F.min("place").alias("segment"), is_last, _collect_sorted_turns()
    )


def _collect_sorted_turns() -> Column:
    last_char = right(rtrim(coalesce("text", lit("")), lit(_SPACES)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    turn = struct(*_ORDER, "is_repeat", fault.alias("fault"))
    return sort_array(collect_list(turn)).alias("turns")


def _role_initial(turn: Column) -> Column:
    *known_roles, other_role = turn_edits.ROLES
    initial = left(turn["role"], lit(1))
    return when(initial.isin(known_roles), initial).otherwise(other_role)


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        role = position(_role_initial(turn), lit(turn_edits.ROLES)) - 1
        fault = zeroifnull(
            array_position(lit(list(turn_edits.FAULTS[1:])), turn["fault"])
        )
        return char(turn_edits.FIRST_SYMBOL + role * len(turn_edits.FAULTS) + fault)

    terminator = when(col("closes"), turn_edits.END_SYMBOL)
    return concat_ws("", transform("turns", encode_turn), terminator)


def _with_boundary_states(segments: DataFrame, editor: TurnEditor) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` states on its conversation's optimal path."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_transfers(sequences: pa.Array) -> pa.Array:
        return editor.transfers(sequences)

    segments = segments.withColumn(
        "transfer", compute_transfers(_encode_turn_symbols())
    )
    segments, metrics = store_with_metrics(segments, highest=F.max("segment"))
    states = _find_optimal_states(
        segments.select("conv_id", "segment", "transfer"), metrics["highest"]
    )
    return join_dimensions(segments, states)


def _find_optimal_states(matrices: DataFrame, highest: int) -> Dimension:
    """Multiply adjacent matrices, recurse on the products, and propagate their states back down."""

    def multiply_matrices(group: pa.Table) -> pa.Table:
        grammar = turn_edits.build_sequence_grammar(
            group.sort_by("segment")["transfer"]
        )
        product = turn_edits.pack_matrices(grammar.transfers.of(grammar.roots))
        keys = group.select(["conv_id", "parent"])[:1].rename_columns(
            ["conv_id", "segment"]
        )
        return keys.append_column("transfer", product)

    def propagate_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        grammar = turn_edits.build_sequence_grammar(group["transfer"])
        bounds = (
            group[name][:1].to_numpy().astype(np.int32) for name in ("entry", "exit")
        )
        _, entries, exits = grammar.unroll(grammar.roots, *bounds)
        keys = {name: group[name] for name in ("conv_id", "segment")}
        return pa.table({**keys, "entry": entries, "exit": exits})

    key_schema = _schema(matrices.select("conv_id", "segment"))
    children = matrices.withColumn("parent", shiftright("segment", FAN_IN_BITS))
    if highest >> FAN_IN_BITS:
        grouped = children.groupBy("conv_id", "parent")
        products = store(
            grouped.applyInArrow(
                multiply_matrices, f"{key_schema}, transfer ARRAY<BIGINT>"
            )
        )
        parent_states = _find_optimal_states(products, highest >> FAN_IN_BITS)
        children = join_dimensions(children, parent_states.renamed(segment="parent"))
    else:
        children = children.withColumns(
            dict.fromkeys(("entry", "exit"), lit(turn_edits.START))
        )
    grouped = children.groupBy("conv_id", "parent")
    states = grouped.applyInArrow(
        propagate_states, f"{key_schema}, entry INT, exit INT"
    )
    return Dimension.store(states, "conv_id", "segment")


def _edit_segments(segments: DataFrame, editor: TurnEditor) -> DataFrame:
    """Compute and apply the edits for each segment.

    Returns ``conv_id``, ``segment``, the original roles' ``initials``, ``cost`` and ``steps``.
    """

    @arrow_udf(_EDITS_TYPE)
    def compute_edits(
        sequences: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        return editor.edits(sequences, entries, exits)

    def apply_edit(turn: Column, step: Column) -> Column:
        is_original = step["edit"] != INSERT
        fields = {
            "edit": step["edit"],
            "turn": when(is_original, turn["turn"]),
            "fault": when(is_original, turn["fault"]),
            "role": coalesce(step["role"], turn["role"]),
            "text": when(is_original, turn["text"]).otherwise(""),
        }
        return struct(*alias_columns(fields))

    steps = zip_with(
        "turns",
        "edits.steps",
        lambda turn, edits: transform(edits, lambda step: apply_edit(turn, step)),
    )
    return segments.withColumn(
        "edits", compute_edits(_encode_turn_symbols(), "entry", "exit")
    ).select(
        "conv_id",
        "segment",
        concat_ws("", transform("turns", _role_initial)).alias("initials"),
        "edits.cost",
        flatten(steps).alias("steps"),
    )


def _summarise_segments(segments: DataFrame) -> DataFrame:
    """Compute the report fields per segment; ``transcript`` is null if no turns remain."""
    turn_numbers = array_distinct(array_compact("steps.turn"))
    retained_steps = F.filter("steps", lambda step: step["edit"] != DELETE)
    lines = transform(
        retained_steps, lambda step: concat_ws(":", step["role"], step["text"])
    )

    def count_faults(name: str) -> Column:
        return F.size(F.filter("steps.fault", lambda fault: fault == name)).cast("long")

    columns = {
        "first_turn": array_min(turn_numbers),
        "last_turn": array_max(turn_numbers),
        **{name: count_faults(name) for name in (BLANK, DUPLICATE, TRUNCATED)},
        "audit": concat_ws("", "steps.edit"),
        "transcript": when(F.size(retained_steps) > 0, concat_ws("\n", lines)),
    }
    n_missing = try_subtract(array_max(turn_numbers), array_min(turn_numbers)) - (
        F.size(turn_numbers) - 1
    )
    gaps = when(F.size(turn_numbers) > 0, n_missing).otherwise(0).alias("gaps")
    return segments.select(
        "conv_id", "segment", "initials", "cost", gaps, *alias_columns(columns)
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    columns = ["conv_id", *_TOTALS, "initials", "audit"]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | {"schema": batch.schema}
            for batch in batches
            for row in batch.to_pylist()
        )
        for (conv_id, schema), segments in groupby(
            rows, itemgetter("conv_id", "schema")
        ):
            output_schema = pa.schema(
                [*map(schema.field, columns), ("repaired_sha256", pa.string())]
            )
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_segment_summaries(segments)}],
                output_schema,
            )

    ordered = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return ordered.mapInArrow(
        merge_partition, f"{_schema(summaries.select(columns))}, repaired_sha256 STRING"
    )


def _merge_segment_summaries(segments: Iterable[dict]) -> dict:
    """Merge a conversation's ordered segment summaries into a single summary."""
    totals = Counter()
    digest = hashlib.sha256()
    separator = b""
    last_turn = None
    string_parts = {"initials": [], "audit": []}
    for segment in segments:
        totals.update({name: segment[name] for name in _TOTALS})
        for name, parts in string_parts.items():
            parts.append(segment[name])
        if last_turn is not None:
            totals["gaps"] += max(0, segment["first_turn"] - last_turn - 1)
        last_turn = segment["last_turn"]
        if segment["transcript"] is not None:
            digest.update(separator + segment["transcript"].encode())
            separator = b"\n"
    concatenated = {name: "".join(parts) for name, parts in string_parts.items()}
    return {**totals, **concatenated, "repaired_sha256": digest.hexdigest()}


def _schema(frame: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in frame.dtypes)
