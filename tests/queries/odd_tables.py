"""Small input tables covering every data quality issue that the queries must handle.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import math
import random
from datetime import datetime, timedelta

from tastemill.sources.tables import SCHEMAS
from tests.helpers import LARGEST_ID, SMALLEST_ID, make_df

USERS = [SMALLEST_ID, LARGEST_ID, -7, 2**40, *range(86)]
MOVIES = [SMALLEST_ID, -7, 9, 10, LARGEST_ID, 0, 2**33, 109, 110, *range(21, 400, 9)]
RATING_VALUES = [0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 5.0] * 3 + [
    0.0,
    -0.0,
    -1.0,
    10.0,
]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
SEGMENTS = ["north", "north", "north", "North", "north ", "(none)", None]
TITLES = [None, ' "A", b ', "Ü"]
FILES = ["a.csv", "A.csv", "_hidden.csv", "with space/ü=1%.csv", "", "long/" * 60]
BOM_LINE = "\N{ZERO WIDTH NO-BREAK SPACE}777,9,3.0"

SKIPPED_LINES = [None, "", " \t\r", "userId,movieId,rating", " userId\t"]
PARSEABLE_LINES = [
    *(
        "007,+9,3.50",
        "-0,10,.5",
        "1,9,5.",
        " 2 ,\v10\f, 1E+0 \r",
        "3,9,-2.5e-1,,,",
        "4,9,1e-999",
    ),
    *(
        f"{SMALLEST_ID},{LARGEST_ID},1",
        f"{'0' * 30}5,9,2",
        '7,9,4,"a, \r8,9,5 ' + "ñ" * 12000,
    ),
]
MALFORMED_LINES = [
    *("USERID,MOVIEID,RATING", "userIds,1,1", f"{LARGEST_ID + 1},9,1", "5,9"),
    *(
        "6",
        ",,,",
        "6,,1",
        "6,9,",
        "6;9;1",
        '"6",9,1',
        "6.0,9,1",
        "6,9.0,1",
        "6 6,9,1",
        "+-6,9,1",
    ),
    *(
        "6,9,NaN",
        "6,9,inf",
        "6,9,1e999",
        "6,9,1d",
        "6,9,0x1p1",
        "6,9,.",
        "6,9,1e",
        "6,9,1_0",
    ),
    *(
        "\N{ARABIC-INDIC DIGIT SIX},9,1",
        "6,9,1\N{NO-BREAK SPACE}",
        "6,9,1\N{LINE SEPARATOR}",
    ),
    "6,9,1\N{UNIT SEPARATOR}",
]
EDGE_CASE_LINES = SKIPPED_LINES + PARSEABLE_LINES + MALFORMED_LINES


def write_edge_case_tables(spark, output_dir):
    rng = random.Random(5)

    def random_user():
        return rng.choice([*USERS, None, 1000, 1001, 1002, 1003])

    def random_movie():
        return rng.choice([*MOVIES, *MOVIES[:9] * 3, None, 5000])

    def random_rating():
        return rng.choice(RATING_VALUES if rng.random() < 0.95 else NOT_FINITE)

    def random_timestamp():
        near_holdout_ts = datetime(2024, 7, 1) + timedelta(
            days=rng.randrange(-900, 180, 30)
        )
        return None if rng.random() < 0.03 else near_holdout_ts

    def random_vector():
        vector = [rng.uniform(-1, 1) for _ in range(5)]
        edge_cases = [None, [], vector[:3], vector * 2, [0.0] * 5]
        edge_cases += [[*vector[1:], value] for value in NOT_FINITE]
        return vector if rng.random() < 0.75 else rng.choice(edge_cases)

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    def random_change_event(index):
        timestamp = datetime(2025, 1, 6) + timedelta(
            days=rng.randrange(-1, 8), seconds=-(index % 2)
        )
        return (
            index - 3,
            random_user(),
            random_movie(),
            random_rating(),
            rng.random() < 0.2,
            timestamp,
            timestamp,
        )

    baskets = _generate_baskets(rng)
    pairs = add_duplicates(
        [(user, movie) for user, movies in baskets.items() for movie in movies]
    )
    ratings = add_duplicates(
        [(*pair, random_rating(), random_timestamp()) for pair in pairs]
    )
    ratings += [
        (None, 9, 1.0, None),
        (1, None, 1.0, None),
        (900, 901, 0.0, datetime(2022, 1, 1)),
    ]
    event_ts = datetime(2025, 3, 1)
    lines = [
        (rng.choice(FILES[:3]), f"{u},{m},{rating},17") for u, m, rating, _ in ratings
    ]
    lines += [(FILES[0], line) for line in EDGE_CASE_LINES] + [
        (name, "1,9,2") for name in FILES[3:] * 2
    ]
    lines = [(FILES[1], BOM_LINE), *lines, (FILES[1], BOM_LINE), ("!first", BOM_LINE)]
    tables = {
        "ratings": ratings,
        "rating_lines": [
            (name, index - 9, line) for index, (name, line) in enumerate(lines)
        ],
        "rating_changes": add_duplicates(
            [random_change_event(index) for index in range(400)]
        )
        + [
            (500 + n, 85, m, None, True, event_ts, event_ts)
            for n, m in enumerate(MOVIES + [5000])
        ]
        + [
            (700 + n, 1004, m, 4.0, False, event_ts, event_ts)
            for n, m in enumerate(baskets[0])
        ],
        "viewers": [(user, rng.choice(SEGMENTS), None) for user in [*USERS[:-5], 1000]],
        "user_pairs": add_duplicates(
            [(random_user(), random_user()) for _ in range(200)] + [(1, 1)]
        ),
        "score_requests": add_duplicates(
            [(n, random_user(), random_movie(), event_ts) for n in range(200)]
        ),
        "target_users": add_duplicates(
            [(user, None) for user in [*USERS[:30], None, 900, 1000]]
        ),
        "user_vectors": [(user, random_vector()) for user in [*USERS[:-3], 1000]],
        "movie_vectors": [(movie, random_vector()) for movie in [*MOVIES[:-3], 5000]],
        "movies": [(movie, rng.choice(TITLES)) for movie in [*MOVIES[2:], 5000]],
        "bundle_movies": add_duplicates(
            [(n % 40, random_movie()) for n in range(90)] + [(-1, None)]
        ),
        "orders": [(order, random_user()) for order in range(200)],
        "lineitem": [
            (
                rng.randrange(210),
                random_movie(),
                rng.choice([*NOT_FINITE, *range(-6, 40), 1e30]),
            )
            for _ in range(500)
        ],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _generate_baskets(rng):
    """Generate random baskets skewed toward a few popular movies.

    The result includes eight identical baskets and a chain of near-duplicates.
    """
    baskets = {
        user: {
            movie for rank, movie in enumerate(MOVIES) if rng.random() < 3 / (rank + 4)
        }
        for user in USERS
    }
    baskets.update({user: set(MOVIES[2:8]) for user in range(8)})
    baskets.update({user: set(MOVIES[user : user + 9]) for user in range(20, 26)})
    return {user: sorted(movies) for user, movies in baskets.items()}
