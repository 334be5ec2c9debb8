"""Tuning and evaluation of effect models: penalty sweeps, ablations, cross-validation and backtests.

Each comparison is fitted as one grid, so the number of scans is independent of the number of models.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sqrt

from halfstar.functions.catalogue import release_year
from halfstar.functions.metrics import TARGET_RMSE, meets_target
from halfstar.functions.ratings import utc_date
from halfstar.models.effects import DEFAULT_PENALTY, EffectModel
from halfstar.models.folds import out_of_fold_errors
from halfstar.models.grid import (
    ALL_EFFECTS,
    GENRES,
    MOVIE,
    MOVIE_AND_USER,
    USER,
    YEAR,
    Effect,
    EffectGrid,
    Variant,
    fit_grid,
    uniform_variants,
)
from halfstar.operators.frames import union_all
from halfstar.operators.ranking import top_k
from halfstar.sources.tables import USER_MOVIE_KEY, literal_table

PENALTIES = tuple(float(lam) for lam in range(11))
FINE_PENALTIES = tuple(quarters / 4 for quarters in range(41))

# Leaderboard labels: the mean alone, each effect added in turn, then the tuned model.
UNREGULARISED_MODELS = (
    "Mean",
    "movies",
    "movies users",
    "movies users years",
    "movies users years genres",
)
TUNED_MODEL = "movies users years genres regular"

ABLATIONS = (
    (MOVIE, USER, YEAR, GENRES),
    (USER, MOVIE, YEAR, GENRES),
    (USER, YEAR, GENRES),
    (MOVIE, YEAR, GENRES),
    (MOVIE, USER, GENRES),
    (MOVIE, USER, YEAR),
)

RATING_YEAR = Effect("rating_year", "rating_year", "b_t", coarse=True)
MOVIE_AGE = Effect("movie_age", "movie_age", "b_a", coarse=True)

# Scores equal to this many decimals count as ties, as they differ only by summation order.
SCORE_DECIMALS = 12
_YEARS_PER_GRID = 24
_BACKTEST_SCHEMA = (
    "test_year INT, n_train BIGINT, n_test BIGINT, n_cold BIGINT, rmse DOUBLE"
)


@dataclass(frozen=True)
class ModelSelection:
    """The validation RMSE of each candidate model, keyed by (number of effects, lam)."""

    grid: EffectGrid
    penalties: Sequence[float]
    scores: dict[tuple[int, float], float | None]

    @property
    def curve(self) -> dict[float, float | None]:
        """The RMSE of the four-effect model by penalty."""
        return {
            float(lam): self.scores[len(ALL_EFFECTS), lam] for lam in self.penalties
        }

    @property
    def best_lam(self) -> float | None:
        """The penalty with the lowest RMSE (the smallest on a tie), or None if none has a score."""
        return select_best_penalty(self.curve)

    def model(self, lam: float) -> EffectModel:
        """Return the four-effect model for one of the evaluated penalties."""
        return EffectModel.from_grid(self.grid, lam)

    def tuning_curve(self) -> DataFrame:
        """Return ``lam`` and ``rmse`` for the four-effect model."""
        return self._table(self.curve.items(), "lam DOUBLE, rmse DOUBLE")

    def leaderboard(self) -> DataFrame:
        """Return ``step``, ``model`` and ``rmse`` as each effect is added, then for the tuned model."""
        rmse_by_model = {
            name: self.scores[n, 0.0] for n, name in enumerate(UNREGULARISED_MODELS)
        }
        rmse_by_model[TUNED_MODEL] = self.curve.get(self.best_lam)
        rows = [
            (step, *entry) for step, entry in enumerate(rmse_by_model.items(), start=1)
        ]
        return self._table(rows, "step INT, model STRING, rmse DOUBLE")

    def verdict(self, target: float = TARGET_RMSE) -> DataFrame:
        """Return one row with the best ``lam``, ``mu``, the tuned ``rmse`` and ``meets_target``."""
        row = (
            self.best_lam,
            self.grid.mu[self.grid.variants[0]],
            self.curve.get(self.best_lam),
        )
        tuned_df = self._table([row], "lam DOUBLE, mu DOUBLE, rmse DOUBLE")
        return tuned_df.withColumn("meets_target", meets_target(col("rmse"), target))

    def _table(self, rows, schema: str) -> DataFrame:
        return literal_table(self.grid.stages[0].table.frame.sparkSession, rows, schema)


def select_best_penalty(curve: dict[float, float | None]) -> float | None:
    """Return the penalty with the lowest score (the smallest on a tie), or None if none has a score."""
    candidates = [
        (round(score, SCORE_DECIMALS), lam)
        for lam, score in curve.items()
        if score is not None
    ]
    return min(candidates)[1] if candidates else None


def leading_effects_variant(n_effects: int, lam: float) -> Variant:
    """Return the variant that uses the first ``n_effects`` of movie, user, year and genres."""
    penalties = tuple(
        lam if position < n_effects else None for position in range(len(ALL_EFFECTS))
    )
    return Variant(penalties, {"n_effects": n_effects, "lam": float(lam)})


def select_model(
    train: DataFrame, validation: DataFrame, penalties: Sequence[float] = PENALTIES
) -> ModelSelection:
    """Score unregularised models with zero to four effects, and the full model at each penalty."""
    variants = [leading_effects_variant(n, 0.0) for n in range(len(ALL_EFFECTS) + 1)]
    variants += [
        leading_effects_variant(len(ALL_EFFECTS), lam) for lam in penalties if lam != 0
    ]
    grid = fit_grid(train, ALL_EFFECTS, variants)
    scores = {
        (row.n_effects, row.lam): row.rmse for row in grid.rmse(validation).collect()
    }
    return ModelSelection(grid, penalties, scores)


def sweep_penalty(
    train: DataFrame,
    validation: DataFrame,
    effects: Sequence[Effect] = ALL_EFFECTS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return ``lam`` and the validation ``rmse`` for each penalty, applied to every effect."""
    variants = uniform_variants(effects, penalties)
    return fit_grid(train, effects, variants, scored_once=True).rmse(validation)


def evaluate_shrinkage(
    train: DataFrame, validation: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``n_effects``, ``lam`` and ``rmse`` for three effects at penalty 1 and four at each penalty."""
    variants = [
        leading_effects_variant(3, 1.0),
        *(leading_effects_variant(4, lam) for lam in penalties),
    ]
    return fit_grid(train, ALL_EFFECTS, variants).rmse(validation)


def sweep_separate_penalties(
    train: DataFrame, validation: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the movie and user model's ``rmse`` for every ``lam_movie`` and ``lam_user`` pair."""
    variants = [
        Variant(
            (lam_movie, lam_user),
            {"lam_movie": float(lam_movie), "lam_user": float(lam_user)},
        )
        for lam_movie, lam_user in product(penalties, repeat=2)
    ]
    return fit_grid(train, MOVIE_AND_USER, variants, scored_once=True).rmse(validation)


def cross_validate_penalty(
    train: DataFrame,
    effects: Sequence[Effect] = ALL_EFFECTS,
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate each penalty, returning ``lam``, the pooled ``rmse`` and ``is_best``.

    Folds are assigned by ``ts`` modulo ``folds``. Unlike a sweep over the validation table, this
    keeps that table held out for the final score. Unseen levels contribute 0. The result is empty
    unless at least two folds have rows.
    """
    folds_df = train.withColumn("fold", pmod("ts", lit(folds)))
    train_filters = {fold: f"fold != {fold}" for fold in range(folds)}
    pooled_df = (
        out_of_fold_errors(
            folds_df, effects, uniform_variants(effects, penalties), train_filters
        )
        .filter(col("n_train") > 0)
        .groupBy("lam")
        .agg(sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse"))
    )
    ranked_df = top_k(
        pooled_df, [F.round("rmse", SCORE_DECIMALS), "lam"], len(penalties)
    )
    return ranked_df.select("lam", "rmse", (col("rank") == 1).alias("is_best"))


def ablate_effects(
    train: DataFrame,
    validation: DataFrame,
    orders: Sequence[Sequence[Effect]] = ABLATIONS,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the validation ``rmse`` for each subset and ordering of ``effects``."""
    merged_order = _merge_effect_orders(orders)
    variants = []
    for order in orders:
        positions = _positions_in_order(merged_order, order)
        penalties = tuple(
            lam if position in positions else None
            for position in range(len(merged_order))
        )
        variants.append(
            Variant(penalties, {"effects": ",".join(e.name for e in order)})
        )
    return fit_grid(train, merged_order, variants).rmse(validation)


def evaluate_time_effects(
    train: DataFrame, validation: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score the movie and user model with and without the rating year and movie age effects."""
    rating_year = F.year(utc_date(col("ts")))
    time_cols = {
        RATING_YEAR.key: rating_year,
        MOVIE_AGE.key: rating_year - release_year(),
    }
    time_effect_sets = ((RATING_YEAR, MOVIE_AGE), (RATING_YEAR,), (MOVIE_AGE,), ())
    orders = [(*MOVIE_AND_USER, *time_effects) for time_effects in time_effect_sets]
    return ablate_effects(
        train.withColumns(time_cols), validation.withColumns(time_cols), orders, lam
    )


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Score the movie and user model on each UTC year after fitting it on all earlier years.

    Returns ``test_year``, ``n_train``, ``n_test``, ``n_cold`` and ``rmse``. ``n_cold`` counts the
    cold-start test rows, whose movie or user is unseen and so contributes 0.
    """
    folds_df = ratings.select(
        *USER_MOVIE_KEY, "rating", F.year(utc_date(col("ts"))).alias("fold")
    )
    test_years = sorted(
        row.fold for row in folds_df.select("fold").dropna().distinct().collect()
    )[1:]
    results = [literal_table(ratings.sparkSession, [], _BACKTEST_SCHEMA)]
    for start in range(0, len(test_years), _YEARS_PER_GRID):
        train_filters = {
            year: f"fold < {year}"
            for year in test_years[start : start + _YEARS_PER_GRID]
        }
        errors_df = out_of_fold_errors(
            folds_df, MOVIE_AND_USER, [Variant((lam, lam))], train_filters
        )
        results.append(
            errors_df.select(
                col("fold").alias("test_year"),
                "n_train",
                col("n").alias("n_test"),
                "n_cold",
                sqrt(col("squared_error") / col("n")).alias("rmse"),
            )
        )
    return union_all(results)


def _merge_effect_orders(orders: Sequence[Sequence[Effect]]) -> list[Effect]:
    """Return a fitting order that contains each of the given orders as a subsequence."""
    merged_order: list[Effect] = []
    for order in orders:
        position = 0
        for effect in order:
            if effect not in merged_order[position:]:
                merged_order.insert(position, effect)
            position = merged_order.index(effect, position) + 1
    return merged_order


def _positions_in_order(
    merged_order: list[Effect], order: Sequence[Effect]
) -> list[int]:
    positions: list[int] = []
    for effect in order:
        positions.append(
            merged_order.index(effect, positions[-1] + 1 if positions else 0)
        )
    return positions
