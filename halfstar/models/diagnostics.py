"""Diagnostics and error analysis for a fitted effect model."""

import operator
from collections.abc import Mapping
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    rpad,
    sqrt,
    zeroifnull,
)

from halfstar.functions.metrics import rmse, strict_mean
from halfstar.functions.numbers import round_for_comparison
from halfstar.functions.ratings import nearest_half_star
from halfstar.models.effects import DEFAULT_PENALTY, EffectModel
from halfstar.models.grid import (
    ALL_EFFECTS,
    GENRES,
    MOVIE,
    USER,
    YEAR,
    Effect,
    fit_grid,
    uniform_variants,
)
from halfstar.operators.frames import alias_columns, union_with_label
from halfstar.operators.genres import per_tag
from halfstar.operators.histograms import EDGE_TOLERANCE, Binning, histograms
from halfstar.operators.ranking import top_k
from halfstar.sources.tables import RATING_COLUMNS

EFFECT_BINNINGS = {
    MOVIE: Binning(bins=10),
    USER: Binning(),
    YEAR: Binning(),
    GENRES: Binning(),
}

_CRITICAL_Z = 1.96


def effect_distributions(model: EffectModel, *effects: Effect) -> DataFrame:
    """Return a histogram per effect. Users are weighted by rating count; other levels count once."""
    series_dfs = {
        effect.symbol: model.table(effect).select(
            col(effect.symbol).alias("x"), "n" if effect == USER else lit(1).alias("n")
        )
        for effect in effects
    }
    return histograms(
        union_with_label("series", series_dfs),
        {e.symbol: EFFECT_BINNINGS[e] for e in effects},
    )


def add_stepwise_predictions(model: EffectModel, ratings_df: DataFrame) -> DataFrame:
    """Return the ratings with ``prediction_<n>`` columns: the mean plus the first ``n`` effects."""
    _, *partial_sums = accumulate(
        (col(effect.symbol) for effect in model.tables), initial=model.mean
    )
    predictions = [
        partial_sum.alias(f"prediction_{n}")
        for n, partial_sum in enumerate(partial_sums, start=1)
    ]
    return model.attach(ratings_df).select(*RATING_COLUMNS, *predictions)


def error_by_split(model: EffectModel, splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n`` and ``rmse`` per ``split`` and ``predictor`` ('mean' or 'effects')."""
    scores = {
        name: model.residuals(ratings_df).agg(
            count("*").alias("n"),
            rmse(col("rating") - model.mean).alias("mean"),
            rmse(col("error")).alias("effects"),
        )
        for name, ratings_df in splits.items()
    }
    return (
        union_with_label("split", scores)
        .unpivot(["split", "n"], ["mean", "effects"], "predictor", "rmse")
        .select("split", "predictor", "n", "rmse")
    )


def gain_by_effect(model: EffectModel, ratings_df: DataFrame) -> DataFrame:
    """Run a paired test of each ``effect`` against the model with only the preceding effects.

    ``gain`` is the reduction in mean squared error over the ``n`` rows the full model can score.
    Its standard error ``se`` is clustered by user. ``is_significant`` is true when the gain is
    positive and significant at the two-sided 5% level.
    """
    effect_cols = [effect.symbol for effect in model.tables]
    errors = accumulate(
        map(col, effect_cols), operator.sub, initial=col("rating") - model.mean
    )
    gains = {
        effect.name: F.sum(F.pow(before, 2) - F.pow(after, 2))
        for effect, (before, after) in zip(model.tables, pairwise(errors), strict=True)
    }
    n, total = col("n"), col("total")
    gain = F.sum(total) / F.sum(n)
    sum_of_squares = (
        F.sum(total * total)
        - 2 * gain * F.sum(total * n)
        + gain**2 * F.sum(F.pow(n, 2))
    )
    se = sqrt(greatest(sum_of_squares, lit(0.0))) / F.sum(n)
    return (
        model.attach(ratings_df)
        .dropna(subset=effect_cols)
        .groupBy("user_id")
        .agg(count("*").alias("n"), *alias_columns(gains))
        .unpivot("n", list(gains), "effect", "total")
        .groupBy("effect")
        .agg(F.sum(n).alias("n"), gain.alias("gain"), se.alias("se"))
        .withColumn("is_significant", col("gain") > _CRITICAL_Z * col("se"))
    )


def error_by_genre(model: EffectModel, ratings_df: DataFrame) -> DataFrame:
    """Return ``n``, ``mean_error`` and ``rmse`` per ``genre``."""
    error = col("error")
    return (
        per_tag(model.residuals(ratings_df))
        .groupBy("genre")
        .agg(
            count("*").alias("n"),
            strict_mean(error).alias("mean_error"),
            rmse(error).alias("rmse"),
        )
    )


def error_by_support(
    train_df: DataFrame, validation_df: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``n``, ``rmse_plain`` and ``rmse_shrunk`` per ``support`` bucket.

    ``support`` is the movie's training row count rounded down to a power of ten, or 0 if unseen.
    """
    unregularised, regularised = uniform_variants(ALL_EFFECTS, (0.0, lam))
    grid = fit_grid(train_df, ALL_EFFECTS, [unregularised, regularised])
    n_digits = length(col(grid.stages[0].counts[unregularised]).cast("string"))
    support = zeroifnull(rpad(lit("1"), n_digits, lit("0")).cast("bigint"))
    return (
        grid.attach(validation_df)
        .groupBy(support.alias("support"))
        .agg(
            count("*").alias("n"),
            rmse(expr(grid.error(unregularised))).alias("rmse_plain"),
            rmse(expr(grid.error(regularised))).alias("rmse_shrunk"),
        )
    )


def calibration(model: EffectModel, ratings_df: DataFrame) -> DataFrame:
    """Return ``n``, ``mean_prediction`` and ``mean_rating`` per predicted half star (``stars``)."""
    stars = nearest_half_star(col("prediction"), EDGE_TOLERANCE)
    return (
        model.predict(ratings_df)
        .groupBy(stars.alias("stars"))
        .agg(
            count("*").alias("n"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
        )
    )


def get_largest_errors(
    model: EffectModel, ratings_df: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` ratings by absolute ``error``, excluding those the model cannot score."""
    scored_df = model.residuals(ratings_df).filter(col("error").isNotNull())
    order_by = [
        round_for_comparison(F.abs("error")).desc(),
        "user_id",
        "movie_id",
        "ts",
        "rating",
        "title",
    ]
    return top_k(scored_df, order_by, k).select(
        "rank", *RATING_COLUMNS, "title", "prediction", "error"
    )
