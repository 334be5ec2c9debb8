"""Small sample datasets. All titles, ids and malformed lines are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np

BIG_ID = 7_000_000_000_000

# Twelve ratings whose effects can be computed by hand as exact fractions.
EXAMPLE_MOVIES = {
    1: ("Alpha (1995)", "Comedy|Romance"),
    2: ("Beta (1995)", "Drama"),
    3: ("Gamma (2001)", "Drama"),
    4: ("Delta (2001)", "Drama|Thriller"),
}
EXAMPLE_TRAIN = [
    (1, 1, 5.0),
    (1, 2, 4.0),
    (1, 3, 3.0),
    (2, 1, 4.0),
    (2, 3, 2.0),
    (2, 4, 0.5),
    (3, 2, 5.0),
    (3, 4, 4.5),
]
EXAMPLE_VALIDATION = [(1, 4, 3.0), (2, 2, 3.5), (3, 1, 5.0), (3, 3, 4.0)]

EDGE_CASE_TITLES = [
    None,
    "",
    "No Year",
    "Twin (1999)",
    "Twin (1999)",
    "Trailing (1995) ",
    "Runner 2049",
    'Quote " and \\ (2001)',
    "Wide （１９９５）",
    "Café 1987\U0001f3ac",
    "12)",
    "Minus (-123)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "||",
    "(none given)",
    "Comedy|Drama",
    "Drama|Comedy",
    "Drama|Drama",
    "drama| Drama",
    "Dark Comedy|Docudrama",
    "Techno-Thriller||Romance",
    "1990",
]
# Epoch seconds around two UTC year boundaries, plus one ordinary timestamp.
EDGE_CASE_TIMESTAMPS = [-1, 0, 1_293_839_999, 1_293_840_000, 1_400_000_000]
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "user::movie::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1;2;3;4",
    " 5 :: 003 :: 4.50 :: +7 ",
    "5::3::3,5::7",
    "5::3::3.::7",
    "5::3::1e0::7",
    "5::3::3.7::7",
    "5::3::-1::-7",
    "5::999::4::7",
    "5:::3::4::7",
    "5\t::3::4::7",
    "99999999999999999999::3::4::7",
    "5::3::99999999999999999999::7",
    "５::3::4::7",
    "6::3::4::8",
    "6::3::4::8",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "3::Short",
    " 4 :::A::B::C",
    "::Nameless::",
    "5",
]


def make_enriched_rows(ratings, movies=EXAMPLE_MOVIES) -> list[tuple]:
    """Expand (user, movie, rating) triples to the enriched schema, with the row index as ``ts``."""
    return [
        (*row, ts, *movies.get(row[1], (None, None))) for ts, row in enumerate(ratings)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all standard tables with nulls, duplicates, ties and a hot movie (1/3 of the rows)."""
    rng = random.Random(7)
    movies = {
        movie
        + BIG_ID
        * (movie % 5 == 0): (
            (
                EDGE_CASE_TITLES[movie]
                if movie < len(EDGE_CASE_TITLES)
                else f"Film {movie} ({1950 + 2 * movie})"
            ),
            (
                EDGE_CASE_GENRES[movie * 3 % len(EDGE_CASE_GENRES)]
                if movie < 22
                else "Drama"
            ),
        )
        for movie in range(30)
    }
    rated_movies = [*list(movies)[:-1], 404]
    users = [user + BIG_ID * (user % 7 == 0) for user in range(-2, 28)]

    def sample_ratings(
        count: int, user_pool=users, movie_pool=rated_movies
    ) -> list[tuple]:
        rows = [
            (
                rng.choice(user_pool),
                3 if rng.random() < 1 / 3 else rng.choice(movie_pool),
                rng.randint(1, 10) / 2,
                rng.choice(EDGE_CASE_TIMESTAMPS) + rng.randint(0, 1),
            )
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def corrupt_row(row: tuple) -> tuple:
        rating = rng.choice([-1.0, 0.0, 3.75, 10.0]) if rng.random() < 0.1 else row[2]
        return tuple(
            None if rng.random() < 0.06 else v for v in (*row[:2], rating, row[3])
        )

    def enrich_row(row: tuple) -> tuple:
        metadata = movies.get(row[1], (None, None))
        return (*row, *(None if rng.random() < 0.05 else value for value in metadata))

    train = [enrich_row(row) for row in sample_ratings(600)]
    start = datetime(2025, 1, 31, 20, tzinfo=UTC)
    feed = [
        corrupt_row(row)
        for row in sample_ratings(150, [*users, 900, 901], [*movies, 404, 405])
    ]
    return {
        "movies": [(movie, *metadata) for movie, metadata in movies.items()],
        "ratings": [corrupt_row(row) for row in sample_ratings(300)]
        + [(None,) * 4] * 2,
        "train_ratings": train,
        "validation_ratings": [enrich_row(row) for row in sample_ratings(80)]
        + train[:5],
        "new_ratings": [
            (*row, start + timedelta(hours=rng.randint(0, 9))) for row in feed * 2
        ],
        "rating_lines": [("::".join(map(str, row)),) for row in sample_ratings(300)]
        + list(zip(EDGE_CASE_RATING_LINES)),
        "movie_lines": [
            (f"{movie}::{t or ''}::{g or ''}",) for movie, (t, g) in movies.items()
        ]
        + list(zip(EDGE_CASE_MOVIE_LINES)),
    }


def make_two_cluster_ratings(
    n_users: int = 120, n_movies: int = 40, density: float = 0.5
) -> list[tuple]:
    """Generate (user, movie, rating) triples, rated high when both ids have the same parity."""
    rng = np.random.default_rng(3)
    return [
        (
            user + BIG_ID,
            movie + BIG_ID,
            (1.5, 4.5)[user % 2 == movie % 2] + rng.integers(-1, 2) / 2,
        )
        for user in range(n_users)
        for movie in range(n_movies)
        if rng.random() < density
    ]
