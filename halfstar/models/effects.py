"""The additive effect model: a global mean plus regularised movie, user, year and genre effects."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from halfstar.models.grid import (
    ALL_EFFECTS,
    MOVIE_AND_USER,
    Effect,
    EffectGrid,
    Variant,
    fit_grid,
    with_effect_keys,
)
from halfstar.operators.frames import union_with_label
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.sources.versions import Version, VersionedFolder

DEFAULT_PENALTY = 5.0


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. Each table holds an effect's key, row count ``n`` and estimated value."""

    # Key of the serving model in a version's metadata.
    SERVED = "model"

    lam: float
    mu: float | None
    n_train: int
    tables: Mapping[Effect, Dimension]

    @classmethod
    def from_grid(
        cls, grid: EffectGrid, lam: float, fitted_on: str = Variant.fitted_on
    ) -> Self:
        """Extract the variant of a fitted grid that uses penalty ``lam`` for all effects.

        Its tables contain only the levels present in the rows matching ``fitted_on``.
        """
        variant = Variant((lam,) * len(grid.effects), fitted_on=fitted_on)
        tables = {
            effect: stage.seen_by(variant).select(
                col(stage.counts[variant]).alias("n"),
                expr(stage.effects[variant]).alias(effect.symbol),
            )
            for effect, stage in zip(grid.effects, grid.stages, strict=True)
        }
        return cls(float(lam), grid.mu[variant], grid.n_train[variant], tables)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the effect tables."""
        return next(iter(self.tables.values())).frame.sparkSession

    @property
    def mean(self) -> Column:
        """The mean training rating as a column."""
        return lit(self.mu).cast("double")

    def describe(self) -> str:
        """Return a one-line summary that identifies this fit."""
        names = ",".join(effect.name for effect in self.tables)
        return f"effects {names} at penalty {self.lam}, {self.n_train} ratings of mean {self.mu}"

    def table(self, effect: Effect) -> DataFrame:
        """Return the effect's table, with one row per level."""
        return self.tables[effect].frame

    def leading(self, effects: Sequence[Effect]) -> Self:
        """Return the model with only its leading ``effects``, which do not depend on later ones."""
        if list(self.tables)[: len(effects)] != list(effects):
            raise ValueError(
                f"The model does not begin with {[e.name for e in effects]}"
            )
        return replace(self, tables={effect: self.tables[effect] for effect in effects})

    def for_training_rows(self) -> Self:
        """Return a model for scoring the training rows, reusing its counts to identify hot keys."""
        return replace(
            self, tables={e: table.counted("n") for e, table in self.tables.items()}
        )

    def narrowed(self, df: DataFrame) -> Self:
        """Return the model filtered to the levels needed by a small batch of rows."""
        keyed_df = with_effect_keys(df, list(self.tables))
        return replace(
            self,
            tables={e: table.narrowed(keyed_df) for e, table in self.tables.items()},
        )

    def levels(self) -> DataFrame:
        """Union all effects into one table of ``effect``, ``level`` (a string), ``n`` and ``b``."""
        effect_dfs = {
            effect.name: self.table(effect).select(
                col(effect.key).cast("string").alias("level"),
                "n",
                col(effect.symbol).alias("b"),
            )
            for effect in self.tables
        }
        return union_with_label("effect", effect_dfs)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a column for each effect, null where the row's level was not seen in training."""
        dimensions = [
            table.select(effect.symbol) for effect, table in self.tables.items()
        ]
        return join_dimensions(with_effect_keys(df, list(self.tables)), *dimensions)

    def predict(self, df: DataFrame, allow_unseen: bool = False) -> DataFrame:
        """Add the effects and the unclipped ``prediction``.

        An unseen level makes the prediction null, or contributes 0 if ``allow_unseen`` is set.
        """
        to_column = zeroifnull if allow_unseen else col
        prediction = sum(
            (to_column(effect.symbol) for effect in self.tables), self.mean
        )
        return self.attach(df).withColumn("prediction", prediction)

    def predict_shifted(self, df: DataFrame, shifts: Dimension) -> DataFrame:
        """Predict every row and add the ``shift`` from a finer-grained model, where available."""
        predictions_df = self.predict(join_dimensions(df, shifts), allow_unseen=True)
        return predictions_df.withColumn(
            "prediction", col("prediction") + zeroifnull("shift")
        )

    def residuals(self, ratings_df: DataFrame, allow_unseen: bool = False) -> DataFrame:
        """Run :meth:`predict` and add ``error``, the rating minus the prediction."""
        error = col("rating") - col("prediction")
        return self.predict(ratings_df, allow_unseen).withColumn("error", error)

    def write_to(self, version: Version, name: str = SERVED) -> None:
        """Write the model to a draft version, to be published with that version's other tables."""
        tables = {
            f"{name}_{effect.name}_effects": self.table(effect)
            for effect in self.tables
        }
        version.write(tables)
        version.notes[name] = {
            "lam": self.lam,
            "mu": self.mu,
            "n_train": self.n_train,
            "effects": [asdict(effect) for effect in self.tables],
            "measures": [
                (table.size, table.null_keys) for table in self.tables.values()
            ],
            "version": version.name,
            "schemas": {
                table_name: version.schemas[table_name] for table_name in tables
            },
        }

    def save(self, folder: str) -> Version:
        """Publish the model to a folder, fully replacing any previous model."""
        with VersionedFolder(self.spark, folder).draft() as version:
            self.write_to(version)
        return version

    @classmethod
    def read_from(cls, version: Version, name: str = SERVED) -> Self:
        """Read the model registered as ``name``; its tables may be stored in an earlier version."""
        metadata = version.notes[name]
        source_version = Version(
            version.spark, version.root, metadata["version"], metadata["schemas"]
        )
        table_specs = zip(
            metadata["effects"], metadata["schemas"], metadata["measures"], strict=True
        )
        tables = {
            Effect(**fields): Dimension(
                source_version.read(table_name), (fields["key"],), *stats
            )
            for fields, table_name, stats in table_specs
        }
        return cls(metadata["lam"], metadata["mu"], metadata["n_train"], tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently published model from a folder."""
        return cls.read_from(VersionedFolder(spark, folder).require_current())


def fit_effects(
    train_df: DataFrame,
    effects: Sequence[Effect] = ALL_EFFECTS,
    lam: float = DEFAULT_PENALTY,
    weight: str | None = None,
) -> EffectModel:
    """Fit each effect once, in order. With ``lam=0`` the effects are unregularised group means."""
    grid = fit_grid(train_df, effects, [Variant((lam,) * len(effects))], weight)
    return EffectModel.from_grid(grid, lam)


def fit_baseline(train_df: DataFrame, lam: float = DEFAULT_PENALTY) -> EffectModel:
    """Fit the regularised movie and user baseline that the personalised models build on."""
    return fit_effects(train_df, MOVIE_AND_USER, lam)
