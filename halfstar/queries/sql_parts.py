"""DuckDB SQL fragments shared by the ``<NAME>_SQL`` statements."""

from collections.abc import Mapping, Sequence

FOUR_EFFECTS = ("b_i", "b_u", "b_y", "b_g")
TWO_EFFECTS = ("b_i", "b_u")


def parse_integer(expr: str) -> str:
    """Build an expression that parses a string as a BIGINT, or null if malformed."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast({expr} AS BIGINT) END"
    )


def parse_decimal(expr: str) -> str:
    """Build an expression that parses an integer or decimal string as a DOUBLE, else null."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') "
        f"THEN try_cast({expr} AS DOUBLE) END"
    )


RELEASE_YEAR = f"CAST({parse_integer('right(left(title, -1), 4)')} AS INT)"
RATING_YEAR = "year(make_timestamp(ts * 1000000))::INT"
EFFECT_GROUP_KEYS = {
    "b_i": "movie_id",
    "b_u": "user_id",
    "b_y": RELEASE_YEAR,
    "b_g": "genres",
    "b_t": RATING_YEAR,
    "b_a": f"{RATING_YEAR} - {RELEASE_YEAR}",
}
UNNEST_GENRES = "unnest(list_distinct(list_filter(string_split(genres, '|'), lambda tag: tag <> '')))"
VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)
SEEN_IN_TRAIN_PREDICATE = """coalesce(
    user_id IN (SELECT user_id FROM train_ratings)
    AND movie_id IN (SELECT movie_id FROM train_ratings), false)"""
COMBINED_SPLITS = """(
    SELECT 'train' AS split, * FROM train_ratings
    UNION ALL SELECT 'validation', * FROM validation_ratings)"""

PARSED_RATINGS_CTE = f"""parsed_ratings AS (
    SELECT *, len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
              AND rating IS NOT NULL AND {parse_integer("split_part(f[3], '.', 1)")} IS NOT NULL
              AS well_formed
    FROM (SELECT line, f, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS movie_id,
                 {parse_decimal("f[3]")} AS rating, {parse_integer("f[4]")} AS ts
          FROM (SELECT line, string_split(line, '::') AS f FROM rating_lines)))"""

PARSED_MOVIES_CTE = f"""parsed_movies AS (
    SELECT f[1] AS id_text, {parse_integer("f[1]")} AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT string_split(line, '::') AS f FROM movie_lines))"""


def fitted(
    penalties: Sequence[float],
    effects: Sequence[str] = FOUR_EFFECTS,
    train: str = "train_ratings",
) -> str:
    """Build CTEs that fit one independent effect model per penalty.

    The ``models`` CTE holds ``lam`` and ``mu``; each effect has a CTE with ``lam, level, n, b``.
    """
    ctes = [
        f"""models AS (
            SELECT unnest({list(penalties)})::DOUBLE AS lam, mu
            FROM (SELECT avg(rating) AS mu FROM {train}))""",
        f"left_0 AS (SELECT *, {_levels(effects)}, rating - mu AS rest FROM {train}, models)",
    ]
    for index, effect in enumerate(effects):
        key = f"{effect}_level"
        ctes += [
            f"""{effect} AS (
                SELECT lam, {key} AS level, count(*) AS n, sum(rest) / (count(*) + lam) AS b
                FROM left_{index} GROUP BY lam, {key})""",
            f"""left_{index + 1} AS (
                SELECT r.* REPLACE (rest - b AS rest)
                FROM left_{index} r
                JOIN {effect} e ON e.lam = r.lam AND e.level IS NOT DISTINCT FROM r.{key})""",
        ]
    return ",\n".join(ctes)


def predicted(
    relation: str, effects: Sequence[str] = FOUR_EFFECTS, unseen: str = "NULL"
) -> str:
    """Build a subquery that scores ``relation`` with every model from :func:`fitted`.

    Each row appears once per model, with its effects, ``prediction`` and ``error``.
    """
    columns = "".join(f"{effect}.b AS {effect}, " for effect in effects)
    terms = "".join(f" + coalesce({effect}.b, {unseen})" for effect in effects)
    joins = "\n".join(
        f"LEFT JOIN {e} ON {e}.lam = r.lam AND {e}.level IS NOT DISTINCT FROM r.{e}_level"
        for e in effects
    )
    return f"""(
        SELECT r.*, {columns} mu{terms} AS prediction, rating - (mu{terms}) AS error
        FROM (SELECT *, {_levels(effects)} FROM {relation}, models) r
        {joins})"""


def rmse(error_expr: str = "error") -> str:
    """Build an RMSE aggregate expression that is null if any error is null."""
    return f"CASE WHEN count({error_expr}) = count(*) THEN sqrt(avg(pow({error_expr}, 2))) END"


def validation_scores(
    penalties: Sequence[float], effects: Sequence[str] = FOUR_EFFECTS
) -> str:
    """Build a subquery that returns ``lam``, ``mu`` and the validation ``rmse`` per penalty."""
    return f"""(
        WITH {fitted(penalties, effects)}
        SELECT lam, mu, {rmse()} AS rmse
        FROM {predicted("validation_ratings", effects)} GROUP BY lam, mu)"""


def scores_by_effect_order(effect_orders: Mapping[str, Sequence[str]]) -> str:
    """Build a query for the validation ``rmse`` of each named effect order at penalty 5."""
    scores = {
        name: validation_scores([5], effects) for name, effects in effect_orders.items()
    }
    return union_all(
        *(f"SELECT '{name}' AS effects, rmse FROM {s}" for name, s in scores.items())
    )


def histogram(series: str, subquery: str, bins: int | None = None) -> str:
    """Build a histogram of column ``x`` of ``subquery``, with ``bins`` bins or half-star bins."""
    value_range = "(max(x) - min(x))"
    width = (
        f"CASE WHEN {value_range} < 1e-9 THEN 0.1 ELSE {value_range} / {bins - 1} END"
        if bins
        else "0.5"
    )
    return f"""(
        WITH v AS ({subquery}),
        layout AS (SELECT min(x) AS low, CAST({width} AS DOUBLE) AS w FROM v),
        binned AS (
            SELECT w, greatest(floor(low / w + 0.5), ceil(x / w - 0.5 - 1e-8))::BIGINT AS bin
            FROM v, layout),
        bins AS (
            SELECT w, unnest(generate_series(min(bin), max(bin))) AS bin FROM binned GROUP BY w)
        SELECT '{series}' AS series, bin, (bin - 0.5) * bins.w AS bin_lo,
               (bin + 0.5) * bins.w AS bin_hi, count(binned.w) AS n
        FROM bins LEFT JOIN binned USING (bin) GROUP BY bin, bins.w)"""


def union_all(*statements: str) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({statement})" for statement in statements
    )


def _levels(effects: Sequence[str]) -> str:
    return ", ".join(
        f"{EFFECT_GROUP_KEYS[effect]} AS {effect}_level" for effect in effects
    )
