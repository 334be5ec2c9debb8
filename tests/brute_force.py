"""Plain in-memory versions of the definitions, to check the distributed ones against."""

import re

import numpy as np
import pandas as pd

from halfstar.sources.tables import table_path


def load(data_dir: str, name: str = "train_ratings") -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def year_of(title: str | None) -> int | None:
    text = (title or "")[:-1][-4:]
    return int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else None


def tags_of(genres: str | None) -> list[str]:
    return sorted(set((genres or "").split("|")) - {""})


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def baseline_predictions(
    train: pd.DataFrame, rows: pd.DataFrame, lam: float = 5
) -> pd.Series:
    """The mean plus shrunk movie and user effects; unseen ids add 0."""
    mu = train.rating.mean()
    rest, prediction = train.rating - mu, mu
    for key in ("movie_id", "user_id"):
        groups = rest.groupby(train[key])
        effect = groups.sum() / (groups.count() + lam)
        rest = rest - train[key].map(effect)
        prediction = prediction + rows[key].map(effect).fillna(0)
    return prediction


def gain_over_baseline(train: pd.DataFrame, predicted: pd.DataFrame) -> float:
    """By what share the RMSE of the column ``prediction`` lies below the baseline's."""
    baseline = rmse(predicted.rating - baseline_predictions(train, predicted))
    return 1 - rmse(predicted.rating - predicted.prediction) / baseline
