"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

A single pass reduces each text to a few counts. Ratios of these counts are summarised in quantile
sketches per language and source, and a document fails if it is an outlier within its own group.
As with Tukey's fences, thresholds lie a multiple of the central range's width outside that range,
so a clean group loses no documents, unlike with a fixed quantile cutoff. No signal needs its own
tuning constant, and no words are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    nullifzero,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from halfstar.llm import quantile_sketch
from halfstar.llm.columns import (
    ROW_KEY,
    WORD_PATTERN,
    let,
    row_key_columns,
    filter_by_row_keys,
    text_or_empty,
    unpack_rows,
)
from halfstar.operators.frames import alias_columns, store, union_all
from halfstar.operators.lookup import Dimension, join_dimensions

GROUP = ("lang", "source")
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low ones too."""

    name: str
    numerator: str
    denominator: str
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars"),
    QualitySignal("capitals", "n_capitals", "word_chars"),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines"),
)


@dataclass(frozen=True)
class OutlierFences:
    """Settings for deriving outlier thresholds (fences) from a quantile sketch.

    The central range spans the quantiles ``tail`` to ``1 - tail``, and the fences lie ``reach``
    times its width outside it. Each endpoint is smoothed by averaging the quantiles within ``blur``
    of it, so a fence moves gradually as a text style becomes more common. A group with fewer than
    ``min_documents`` falls back to the sketch of its language, then to that of the corpus.

    Quartiles underestimate the spread of a skewed ratio, so the width is expanded to the distance
    between the quantiles ``far_tail`` and ``1 - far_tail``. For a ratio that is mostly zero, it is
    expanded to the median of the non-zero values.

    Those tails may consist of low-quality documents, so the merged language and corpus sketches cap
    the expansion. Each allows the maximum standard error of a proportion at its median text length
    or, if larger and the ratio is not mostly zero, ``reach`` times the width of its own central
    range. A ratio with no spread uses the cap as its width.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    tail: float = 0.25
    reach: float = 3.0
    min_documents: int = 100
    far_tail: float = 0.05
    blur: float = 0.1


def assess_quality(
    documents: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts` fields, ``base_failed``, ``outliers``, ``kept``.

    ``base_failed`` flags texts that are rejected regardless of source: those with fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent repeated words. They do not
    affect the thresholds. ``outliers`` lists the signals outside the thresholds of the document's
    group, and ``kept`` is true if both checks pass.

    Each input row yields one output row and counts towards the sketches, including duplicates and
    null ids. A null text has no words, and a null language or source is a regular grouping value.
    Values equal to a threshold pass. Long texts are not truncated, empty input returns no rows, and
    other columns are not read.
    """
    return _apply_quality_rules(documents, fences).drop(*ROW_KEY, *GROUP)


def filter_quality(
    documents: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns regardless of name.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, even with a null
    id, language or source. Long texts are not truncated, values equal to a threshold pass, and
    empty input returns no rows.
    """
    return unpack_rows(
        filter_by_row_keys(
            documents, _apply_quality_rules(documents, fences).filter("kept")
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by any window of ``REPEAT_WINDOW`` words
    that occurs more than once).
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def adaptive_thresholds(
    sketches: DataFrame, groups: DataFrame, fences: OutlierFences
) -> DataFrame:
    """Compute ``<signal>_low`` and ``<signal>_high`` for each language and source in ``groups``.

    ``groups`` is a stored table. ``sketches`` covers the signals and their denominators per group.
    """
    # Depth is the number of grouping columns in a rollup level: both, language only, or none.
    depths = range(len(GROUP) + 1)
    keys = {f"level_{name}": name for name in GROUP}
    level_columns = {
        key: when(col("depth") > i, col(keys[key])) for i, key in enumerate(keys)
    }

    def explode_levels(df: DataFrame) -> DataFrame:
        return df.withColumn("depth", explode(lit(list(depths)))).withColumns(
            level_columns
        )

    merged = store(quantile_sketch.merge(explode_levels(sketches), ["depth", *keys]))
    ranges = _central_ranges(merged, ["depth", *keys], fences)
    ranges = ranges.filter((col("n") >= fences.min_documents) | (col("depth") == 0))
    candidate_ranges = join_dimensions(
        explode_levels(groups), Dimension.store(ranges, "depth", *keys), how="inner"
    )

    lower, upper, expanded_width = (
        max_by(name, "depth") for name in ("lower", "upper", "stretch")
    )
    width_cap = F.min(when(col("depth") < len(GROUP), col("limit")))
    margin = fences.reach * greatest(upper - lower, least(expanded_width, width_cap))
    bounds = {"low": lower - margin, "high": upper + margin}
    by_signal = candidate_ranges.groupBy(*GROUP, "signal").agg(*alias_columns(bounds))
    pivoted = by_signal.groupBy(*GROUP).pivot(
        "signal", [signal.name for signal in fences.signals]
    )
    return pivoted.agg(*(F.max(bound).alias(bound) for bound in bounds))


def _central_ranges(
    sketches: DataFrame, keys: Sequence[str], fences: OutlierFences
) -> DataFrame:
    """Compute the central range for each key and ``signal``.

    Returns the count ``n``, the endpoints ``lower`` and ``upper``, the width implied by the tails
    (``stretch``), and a cap on that width (``limit``).
    """
    probabilities = {
        "far_lower": fences.far_tail,
        "lower": (fences.tail - fences.blur, fences.tail + fences.blur),
        "median": 0.5,
        "upper": (1 - fences.tail - fences.blur, 1 - fences.tail + fences.blur),
        "far_upper": 1 - fences.far_tail,
    }
    quantiles = quantile_sketch.estimate_quantiles(sketches, keys, **probabilities)
    nonzero_medians = quantile_sketch.estimate_quantiles(
        quantile_sketch.drop_zero_bucket(sketches), keys, usual=0.5
    )
    ratio_names = array(
        *(when(col("signal") == s.denominator, s.name) for s in fences.signals)
    )
    median_length = col("median").alias("length")
    lengths = quantiles.select(
        *keys, explode(ratio_names).alias("signal"), median_length
    )
    stats = union_all([quantiles, nonzero_medians.drop("n"), lengths]).groupBy(
        *keys, "signal"
    )
    stats = stats.agg(
        *(F.max(name).alias(name) for name in ("n", "usual", "length", *probabilities))
    )

    is_mostly_nonzero = col("median") > 0
    max_std_error = try_divide(lit(0.5), sqrt("length"))
    tail_span = nullifzero(col("far_upper") - col("far_lower"))
    widths = {
        "stretch": when(is_mostly_nonzero, tail_span).otherwise(col("usual")),
        "limit": greatest(
            max_std_error, when(is_mostly_nonzero, fences.reach * expr("upper - lower"))
        ),
    }
    return stats.select(*keys, "signal", "n", "lower", "upper", *alias_columns(widths))


def _apply_quality_rules(documents: DataFrame, fences: OutlierFences) -> DataFrame:
    counts = inline(array(text_counts(text_or_empty())))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    doc_stats = store(documents.select("doc_id", *GROUP, *row_key_columns(), counts))
    doc_stats = doc_stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )
    values = {signal.name: signal.value() for signal in fences.signals}
    values |= {signal.denominator: col(signal.denominator) for signal in fences.signals}
    sketches = quantile_sketch.build_sketch(
        doc_stats.filter("NOT base_failed"), GROUP, values
    )
    groups = store(doc_stats.select(*GROUP).distinct())
    thresholds = Dimension.store(adaptive_thresholds(sketches, groups, fences), *GROUP)
    outliers = array_compact(
        array(*(when(_is_outlier(s), s.name) for s in fences.signals))
    )
    assessed = join_dimensions(doc_stats, thresholds).select(
        *doc_stats.columns, outliers.alias("outliers")
    )
    return assessed.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _is_outlier(signal: QualitySignal) -> Column:
    is_high = signal.value() > col(f"{signal.name}_high")
    return (
        is_high | (signal.value() < col(f"{signal.name}_low"))
        if signal.two_sided
        else is_high
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash, and are only sorted if the text contains a duplicate.
    """

    def hash_windows(word_hashes: Column) -> Column:
        starts = sequence(lit(1), size(word_hashes) - REPEAT_WINDOW + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def count_coverage(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda value, i: struct(value.alias("hash"), i.alias("at"))
        )
        count = let(
            let(sort_array(indexed_windows), _repeated_window_starts),
            _count_covered_words,
        )
        return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)

    windows = let(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(size(words) > REPEAT_WINDOW, let(windows, count_coverage)).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (get(ordered, i + offset)["hash"] for offset in (-1, 1))
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    return sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
