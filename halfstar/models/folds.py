"""Out-of-fold evaluation: every fold is scored by models that were fitted without it.

Movie and user effects are fitted for all folds in one grid. One more pass sums the residuals and
squared residuals per fold and cell (a combination of coarse effect levels). The coarse effects are
then fitted and scored on that small aggregate, so they are never joined to the ratings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql_text import (
    CommonSubexpressions,
    sql_case,
    sql_double,
    sql_explode_rows,
)
from halfstar.models.grid import (
    Effect,
    EffectGrid,
    Variant,
    fitted_grid,
    with_effect_keys,
)
from halfstar.operators.frames import pin, sum_by

VariantsByFold = Mapping[int, Sequence[Variant]]


def out_of_fold_errors(
    df: DataFrame,
    effects: Sequence[Effect],
    variants: Sequence[Variant],
    train_conditions: Mapping[int, str],
) -> DataFrame:
    """Fit and score each variant for each fold. Every variant must use all effects.

    ``df`` has an integer ``fold`` column, and ``train_conditions`` maps each fold to be scored to
    the SQL condition on that column that selects its training rows. The ratings are neither copied
    nor rescanned per fold. A level unseen in a fold's training rows contributes 0.

    Returns ``fold``, ``n_train``, the fold's row count ``n``, the count ``n_cold`` of rows with an
    unseen level, the variant's labels and its total ``squared_error``.
    """
    n_fine = 1 + max((i for i, e in enumerate(effects) if not e.coarse), default=0)
    variants_by_fold = {
        fold: [
            Variant(variant.penalties[:n_fine], fitted_on=condition)
            for variant in variants
        ]
        for fold, condition in train_conditions.items()
    }
    fine_variants = [
        variant for group in variants_by_fold.values() for variant in group
    ]
    df = with_effect_keys(df, effects)
    coarse_keys = [effect.key for effect in effects[n_fine:]]
    with fitted_grid(
        df, effects[:n_fine], fine_variants, carried=["fold", *coarse_keys]
    ) as (grid, get_joined_df):
        cells_df = pin(
            _aggregate_cells(get_joined_df(), grid, variants_by_fold, coarse_keys)
        )
    for effect_idx in range(n_fine, len(effects)):
        cells_df = _apply_coarse_effect(
            cells_df, effects[effect_idx], [v.penalties[effect_idx] for v in variants]
        )

    n_train = sql_case(
        "fold",
        {f: f"{grid.n_train[group[0]]}L" for f, group in variants_by_fold.items()},
    )
    scores = [
        v.label_columns() | {"squared_error": f"squares_{i}"}
        for i, v in enumerate(variants)
    ]
    return (
        sum_by(
            cells_df,
            ["fold"],
            "n",
            "n_cold",
            *(score["squared_error"] for score in scores),
        )
        .filter("n > 0")
        .selectExpr(
            "fold", f"{n_train} AS n_train", "n", "n_cold", sql_explode_rows(scores)
        )
    )


def _add_fold_errors(
    df: DataFrame, grid: EffectGrid, variants_by_fold: VariantsByFold
) -> DataFrame:
    """Add ``is_cold`` and each variant's out-of-fold ``error_<i>``, using the grid's totals."""
    variants = [
        dict(zip(variants_by_fold, per_fold, strict=True))
        for per_fold in zip(*variants_by_fold.values(), strict=True)
    ]
    mu = sql_case(
        "fold", {fold: sql_double(grid.mu[v]) for fold, v in variants[0].items()}
    )
    base_exprs = {"is_cold": "false"} | {
        f"error_{i}": f"rating - {mu}" for i in range(len(variants))
    }
    for stage in grid.stages:
        effect_exprs = [
            sql_case("fold", {f: stage.effects[v] for f, v in per_fold.items()})
            for per_fold in variants
        ]
        updates = {
            f"error_{i}": f"- coalesce({effect}, 0)"
            for i, effect in enumerate(effect_exprs)
        }
        updates["is_cold"] = f"OR {effect_exprs[0]} IS NULL"
        df = df.withColumns(
            {name: expr(f"{base_exprs[name]} {updates[name]}") for name in base_exprs}
        )
        base_exprs = {name: name for name in base_exprs}
    return df


def _aggregate_cells(
    df: DataFrame,
    grid: EffectGrid,
    variants_by_fold: VariantsByFold,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate ``n``, ``n_cold`` and ``squares_<i>`` of the held-out rows per scored fold and cell.

    Also returns the training row count ``n_fit`` and, if ``keys`` is non-empty, the residual sums
    ``held_<i>`` (held-out rows) and ``fit_<i>`` (training rows).
    """
    sums = CommonSubexpressions("sum")
    fold_projections = []
    n = sums.add_sum("1")
    for fold, group in variants_by_fold.items():
        holdout_sums = {"n": n, "n_cold": sums.add_sum("INT(is_cold)")}
        train_sums = {"n_fit": n}
        for i, variant in enumerate(group):
            holdout_sums[f"squares_{i}"] = sums.add_sum(f"error_{i} * error_{i}")
            if keys:
                holdout_sums[f"held_{i}"] = train_sums[f"fit_{i}"] = sums.add_sum(
                    grid.error(variant, True)
                )
        fold_projections.append(
            {"fold": str(fold)}
            | {
                name: f"IF(fold = {fold}, {total}, 0)"
                for name, total in holdout_sums.items()
            }
            | {
                name: f"IF({group[0].fitted_on}, {total}, 0)"
                for name, total in train_sums.items()
            }
        )
    grouped = _add_fold_errors(df, grid, variants_by_fold).groupBy("fold", *keys)
    exploded_df = grouped.agg(*map(expr, sums.definitions())).selectExpr(
        *keys, sql_explode_rows(fold_projections)
    )
    return sum_by(exploded_df, ["fold", *keys], *list(fold_projections[0])[1:])


def _apply_coarse_effect(
    cells_df: DataFrame, effect: Effect, penalties: Sequence[float]
) -> DataFrame:
    """Fit a coarse effect for each fold and variant, and subtract it from the residual aggregates."""
    window = f"OVER (PARTITION BY fold, {effect.key})"
    window_exprs = [f"sum(n_fit) {window} AS seen"]
    updates = {"n_cold": "IF(seen = 0, n, n_cold)"}
    for i, lam in enumerate(penalties):
        regularised_mean = f"try_divide(sum(fit_{i}) {window}, sum(n_fit) {window} + {sql_double(lam)})"
        window_exprs.append(f"coalesce({regularised_mean}, 0) AS b_{i}")
        updates[f"fit_{i}"] = f"fit_{i} - n_fit * b_{i}"
        updates[f"held_{i}"] = f"held_{i} - n * b_{i}"
        updates[f"squares_{i}"] = f"squares_{i} - b_{i} * (2 * held_{i} - n * b_{i})"
    fitted_df = cells_df.selectExpr("*", *window_exprs)
    return fitted_df.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in cells_df.columns)
    )
