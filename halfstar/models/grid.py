"""Fit many variants of the additive effect model in a few shared passes over the ratings.

The model is ``rating = mu + effect_1 + ... + effect_k``. Effects are fitted once each, in order:
a level's effect is the sum of its residuals, after subtracting ``mu`` and the earlier effects,
divided by its rating count plus a penalty.

Only counts and residual sums are stored, as columns of one table per effect; the penalty is applied
on read. Variants that are identical up to a stage therefore share their columns, and an additional
penalty or fold costs a column rather than a scan. Columns are expressed as SQL strings, which makes
them easy to deduplicate.

Per-variant columns are never shuffled with the ratings. After a shuffle join, the ratings are first
repartitioned by the next effect's key, then aggregated and joined to the aggregates within each
partition. If only the movie, year and genres effects remain after that, per-movie aggregates are
shuffled instead of the ratings.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from halfstar.functions.catalogue import release_year
from halfstar.functions.sql_text import (
    CommonSubexpressions,
    sql_double,
    sql_literal,
    sql_explode_rows,
)
from halfstar.operators.lookup import Dimension, Gathered, join_dimensions


@dataclass(frozen=True)
class Effect:
    """An additive term, with a value named ``symbol`` for each level of the ``key`` column.

    A ``coarse`` effect has low cardinality: far fewer levels than there are ratings.
    """

    name: str
    key: str
    symbol: str
    coarse: bool = False


MOVIE = Effect("movie", "movie_id", "b_i")
USER = Effect("user", "user_id", "b_u")
YEAR = Effect("year", "release_year", "b_y", coarse=True)
GENRES = Effect("genres", "genres", "b_g", coarse=True)

ALL_EFFECTS = (MOVIE, USER, YEAR, GENRES)
MOVIE_AND_USER = (MOVIE, USER)

# These are movie attributes, so their combined cardinality is about the number of movies.
_MOVIE_SIDE = {MOVIE, YEAR, GENRES}


@dataclass(frozen=True)
class Variant:
    """One model configuration in a grid.

    ``penalties`` has an entry for each effect in the grid; None excludes that effect.
    ``labels`` become the columns that identify the variant in a table of scores.
    ``fitted_on`` is a SQL predicate that selects its training rows, e.g. for a fold.
    """

    penalties: tuple[float | None, ...]
    labels: Mapping[str, Any] = field(default_factory=dict, compare=False)
    fitted_on: str = "true"

    def __post_init__(self):
        if not all(penalty is None or penalty >= 0 for penalty in self.penalties):
            raise ValueError(f"Penalties must not be negative: {self.penalties}")

    def uses(self, place: int) -> bool:
        """Return whether the variant includes the effect at index ``place`` in the fitting order."""
        return self.penalties[place] is not None

    def label_columns(self) -> dict[str, str]:
        """Return the labels as SQL literals."""
        return {name: sql_literal(value) for name, value in self.labels.items()}


@dataclass(frozen=True)
class ResidualTotals:
    """SQL expressions for the rating count and the residual sum that a row represents."""

    count: str
    total: str


@dataclass(frozen=True)
class Stage:
    """One effect's lookup table, with SQL expressions for each variant that includes the effect.

    An entry of ``effects`` evaluates to null for a level that the variant has not seen. If the
    table was aggregated from repartitioned rows, ``in_place`` holds the same data in a form that
    those rows can join without shuffling it.
    """

    table: Dimension
    counts: Mapping[Variant, str]
    effects: Mapping[Variant, str]
    in_place: Dimension | None = None

    @classmethod
    def of(
        cls,
        place: int,
        table: Dimension,
        variant_totals: Mapping[Variant, ResidualTotals],
    ) -> Self:
        """Build a stage, computing effects before the join unless that would widen the table."""
        counts = {variant: totals.count for variant, totals in variant_totals.items()}
        effects = {
            variant: f"{totals.total} / ({totals.count} + {sql_double(variant.penalties[place])})"
            for variant, totals in variant_totals.items()
        }
        if len(set(effects.values())) > len(
            {totals.total for totals in variant_totals.values()}
        ):
            return cls(table, counts, effects)
        effect_exprs = CommonSubexpressions(f"_effect{place}")
        effects = {variant: effect_exprs.add(sql) for variant, sql in effects.items()}
        columns = (*dict.fromkeys(counts.values()), *effect_exprs.definitions())
        return cls(table.select(*map(expr, columns)), counts, effects)

    def seen_by(self, variant: Variant) -> Dimension:
        """Return the table filtered to the levels present in the variant's training rows."""
        if len(set(self.counts.values())) == 1:
            return self.table
        return replace(
            self.table, frame=self.table.frame.filter(isnotnull(self.counts[variant]))
        )

    @cached_property
    def for_training_rows(self) -> Dimension:
        """The table for joins with the training rows, using its counts to identify hot keys."""
        return self.table.counted(
            expr(f"greatest({', '.join(['0', '1', *set(self.counts.values())])})")
        )


@dataclass(frozen=True)
class EffectGrid:
    """A grid of fitted model variants."""

    effects: Sequence[Effect]
    variants: Sequence[Variant]
    n_train: Mapping[Variant, int]
    mu: Mapping[Variant, float | None]
    stages: Sequence[Stage]

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Join the stage columns that :meth:`error` needs onto the ratings."""
        # Joined columns are carried through every later shuffle, so join the largest table last.
        tables = sorted(
            (stage.table for stage in self.stages), key=lambda t: (t.is_small, t.size)
        )
        return join_dimensions(with_effect_keys(ratings, self.effects), *tables)

    def error(self, variant: Variant, allow_unseen: bool = False) -> str:
        """Return SQL for rating minus prediction; unseen levels give null, or add 0 if allowed."""
        terms = _variant_effect_exprs(variant, self.stages)
        terms = [f"coalesce({term}, 0)" for term in terms] if allow_unseen else terms
        return " - ".join(["rating", sql_double(self.mu[variant]), *terms])

    def rmse(self, ratings: DataFrame, allow_unseen: bool = False) -> DataFrame:
        """Score all variants in one pass, returning the labels and ``rmse`` of each.

        The score is null if any row has a null rating, or has a level that the variant has not seen
        and ``allow_unseen`` is not set.
        """
        aggs = CommonSubexpressions("sum")
        row_count = aggs.add_sum("1")
        scores = []
        for variant in self.variants:
            # SUM ignores nulls but propagates NaN.
            error = self.error(variant, allow_unseen)
            sse = aggs.add_sum(f"coalesce(pow({error}, 2), DOUBLE('NaN'))")
            scores.append(
                {
                    **variant.label_columns(),
                    "rmse": f"nanvl(sqrt({sse} / {row_count}), NULL)",
                }
            )
        return (
            self.attach(ratings)
            .selectExpr(*aggs.definitions())
            .selectExpr(sql_explode_rows(scores))
        )


def uniform_variants(
    effects: Sequence[Effect], penalties: Sequence[float]
) -> list[Variant]:
    """Return one variant per penalty, labelled ``lam``, that applies it to every effect."""
    return [Variant((lam,) * len(effects), {"lam": float(lam)}) for lam in penalties]


def with_effect_keys(ratings: DataFrame, effects: Sequence[Effect]) -> DataFrame:
    """Derive the release year from the title if an effect needs it and the column is missing."""
    if YEAR in effects and YEAR.key not in ratings.columns:
        return ratings.withColumn(YEAR.key, release_year())
    return ratings


def fit_grid(
    train: DataFrame,
    effects: Sequence[Effect],
    variants: Sequence[Variant],
    weight: str | None = None,
    scored_once: bool = False,
) -> EffectGrid:
    """Fit every variant, with one pass over ``train`` for each effect.

    Trailing coarse effects share a single pass, which aggregates the ratings by their combined
    keys. ``weight`` names a column with the number of ratings that each row represents. Rows with a
    null rating are ignored.

    Set ``scored_once`` to defer the last pass over a large table to the scoring job, so that the
    last effect's per-variant columns are neither materialised nor shuffled.
    """
    with fitted_grid(train, effects, variants, weight, scored_once=scored_once) as (
        grid,
        _,
    ):
        return grid


@contextmanager
def fitted_grid(
    train: DataFrame,
    effects: Sequence[Effect],
    variants: Sequence[Variant],
    weight: str | None = None,
    carried: Sequence[str] = (),
    scored_once: bool = False,
) -> Iterator[tuple[EffectGrid, Callable[[], DataFrame]]]:
    """Run :func:`fit_grid` as a context manager, for callers that rescan the training rows.

    Yields the grid and a function that returns those rows with their ``carried`` columns and the
    totals of all stages. The rows are read from the fit's cache, so consume them inside the block.
    """
    if not variants or any(
        len(variant.penalties) != len(effects) for variant in variants
    ):
        raise ValueError("Give at least one variant, each with one penalty per effect")
    rated_df = with_effect_keys(train, effects).filter(col("rating").isNotNull())
    counts = {
        variant: f"IF({variant.fitted_on}, {weight or 1}, NULL)" for variant in variants
    }
    first_stage, n_train, mu = _fit_first_stage(rated_df, effects[0], counts)

    totals = {
        v: ResidualTotals(n, f"{n} * (rating - {sql_double(mu[v])})")
        for v, n in counts.items()
    }
    residuals = _Residuals(rated_df, totals, (first_stage,))
    stages = [first_stage]
    with ExitStack() as caches:
        for position in range(1, len(effects)):
            remaining = range(position, len(effects))
            keys = [effects[i].key for i in remaining]
            if (
                len(remaining) > 1
                and not carried
                and residuals.shrinks_by(effects[position:])
            ):
                active_variants = [
                    variant for variant in variants if any(map(variant.uses, remaining))
                ]
                residuals = residuals.summarised(keys, active_variants)
            elif (
                len(variants) > 1
                and not effects[position].coarse
                and residuals.is_scattered
            ):
                residuals = residuals.gathered_by(
                    [*keys, *carried], max(n_train.values())
                )
                if len(remaining) > 1 or carried:
                    caches.enter_context(residuals.gathered)
            stages.append(
                residuals.fit(
                    position, effects[position], scored_once and len(remaining) == 1
                )
            )
            residuals = replace(residuals, fitted=(*residuals.fitted, stages[-1]))
        yield EffectGrid(effects, variants, n_train, mu, stages), residuals.joined


def _fit_first_stage(
    df: DataFrame, effect: Effect, counts: Mapping[Variant, str]
) -> tuple[Stage, dict[Variant, int], dict[Variant, float | None]]:
    """Sum the raw ratings per level, then centre the sums on the means from the same pass."""
    aggs = CommonSubexpressions("_stage0")
    totals = {
        v: ResidualTotals(aggs.add_sum(n), aggs.add_sum(f"{n} * rating"))
        for v, n in counts.items()
    }
    totals_df = df.groupBy(effect.key).agg(*map(expr, aggs.definitions()))
    table = Dimension.pin(
        totals_df, effect.key, **{name: F.sum(name) for name in aggs.names()}
    )
    n_train = {v: table.observed[t.count] or 0 for v, t in totals.items()}
    mu = {
        v: table.observed[totals[v].total] / n if n else None
        for v, n in n_train.items()
    }
    centred_exprs = {
        t.total: f"{t.total} - {t.count} * {sql_double(mu[v])}"
        for v, t in totals.items()
    }
    centred_df = table.frame.withColumns(
        {name: expr(sql) for name, sql in centred_exprs.items()}
    )
    active_totals = {variant: t for variant, t in totals.items() if variant.uses(0)}
    return Stage.of(0, replace(table, frame=centred_df), active_totals), n_train, mu


def _variant_effect_exprs(variant: Variant, stages: Sequence[Stage]) -> list[str]:
    return [stage.effects[variant] for stage in stages if variant in stage.effects]


@dataclass(frozen=True)
class _Residuals:
    """Raw or pre-aggregated ratings, and the ``fitted`` stages still to be subtracted from them.

    Once repartitioned into ``gathered``, they include the columns of the first ``n_attached`` stages.
    """

    rows: DataFrame
    tallies: Mapping[Variant, ResidualTotals]
    fitted: tuple[Stage, ...] = ()
    measured: Dimension | None = None
    gathered: Gathered | None = None
    n_attached: int = 0

    @property
    def is_scattered(self) -> bool:
        return not self.measured and not all(
            stage.table.is_small for stage in self.fitted
        )

    def shrinks_by(self, effects: Sequence[Effect]) -> bool:
        """Return whether partial aggregation by these effects' keys reduces a task's row count.

        At movie cardinality, this only holds for the large partitions of repartitioned rows.
        """
        is_coarse = all(effect.coarse for effect in effects)
        return is_coarse or (
            self.gathered is not None and _MOVIE_SIDE.issuperset(effects)
        )

    def joined(self) -> DataFrame:
        df, pending = self.rows, self.fitted[self.n_attached :]
        if self.gathered:
            df, pending = self.gathered.join(pending[0].in_place), pending[1:]
        return join_dimensions(
            df, *(s.table if self.measured else s.for_training_rows for s in pending)
        )

    def gathered_by(self, keys: Sequence[str], n_rows: int) -> "_Residuals":
        """Repartition by the first key, keeping only the keys and the residuals' input columns."""
        exprs = [totals.total for totals in self.tallies.values()]
        exprs += (sql for stage in self.fitted for sql in stage.effects.values())
        joined_df = self.joined()
        referenced_names = {*keys, *re.findall(r"\w+", " ".join(exprs))}
        columns = [name for name in joined_df.columns if name in referenced_names]
        repartitioned = Gathered(joined_df, keys[0], columns, n_rows, self.rows)
        return replace(self, gathered=repartitioned, n_attached=len(self.fitted))

    def summarised(
        self, keys: Sequence[str], variants: Sequence[Variant]
    ) -> "_Residuals":
        keys = list(dict.fromkeys(keys))
        agg_cols, variant_totals = self._sums(variants, "_cell")
        aggregated = Dimension.pin(self._totals(keys, agg_cols), *keys)
        return _Residuals(aggregated.frame, variant_totals, measured=aggregated)

    def fit(self, place: int, effect: Effect, read_once: bool) -> Stage:
        variants = [variant for variant in self.tallies if variant.uses(place)]
        agg_cols, variant_totals = self._sums(variants, f"_stage{place}")
        if read_once and self._is_summed_in_place:
            return Stage.of(
                place, self.gathered.totals_in_place(*agg_cols), variant_totals
            )
        totals_df = self._totals([effect.key], agg_cols)
        if self.measured and self.measured.is_small:
            # An aggregate of a small table is no larger, and is cheaper to recompute than to store.
            return Stage.of(
                place,
                Dimension(totals_df, (effect.key,), self.measured.size),
                variant_totals,
            )
        table = Dimension.pin(totals_df, effect.key)
        stage = Stage.of(place, table, variant_totals)
        if not self._is_summed_in_place:
            return stage
        colocated_table = table if table.is_small else replace(table, frame=totals_df)
        return replace(
            stage, in_place=Stage.of(place, colocated_table, variant_totals).table
        )

    @property
    def _is_summed_in_place(self) -> bool:
        return self.gathered is not None and self.n_attached == len(self.fitted)

    def _totals(self, keys: Sequence[str], agg_cols: Sequence[Column]) -> DataFrame:
        if self._is_summed_in_place:
            return self.gathered.totals(*agg_cols)
        return self.joined().groupBy(*keys).agg(*agg_cols)

    def _sums(
        self, variants: Sequence[Variant], prefix: str
    ) -> tuple[list[Column], dict[Variant, ResidualTotals]]:
        aggs = CommonSubexpressions(prefix)
        variant_totals = {}
        for variant in variants:
            totals = self.tallies[variant]
            effect_sum = " + ".join(_variant_effect_exprs(variant, self.fitted)) or "0"
            residual = f"{totals.total} - {totals.count} * ({effect_sum})"
            variant_totals[variant] = ResidualTotals(
                aggs.add_sum(totals.count), aggs.add_sum(residual)
            )
        return list(map(expr, aggs.definitions())), variant_totals
