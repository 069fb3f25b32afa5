"""Small edge-case tables. All data, including the malformed lines and configs, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.models.published import PREVIOUS_MODEL
from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.sources.schemas import GENRES, TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
FEED_START = datetime(2024, 6, 1, tzinfo=UTC)
FEED_START_SECONDS = int(FEED_START.timestamp())

LISTED_MOVIES = [*range(60), -4, 2**32 + 7, LARGEST]
UNLISTED_MOVIES = [900, 901]
USERS = [*range(1, 25), 0, -3, 1_000_000, 1_000_001, 2**40, SMALLEST]
USER_WHO_RATED_ALL = 30
USER_WITH_TWO_LEFT = 31
USER_WITHOUT_MOVIES = 32
FEED_ONLY_USER = 40
UNKNOWN_USER = 77


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in TABLE_SCHEMAS[table_name].items()
        ]
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def movie(
    movie_id: int, title: str | None, release_date: str | None = None, *genres: str
) -> tuple:
    return (
        movie_id,
        title,
        release_date,
        None,
        None,
        *[int(genre in genres) for genre in GENRES],
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    test_rows = [row for row in ratings if rng.random() < 0.2]
    return {
        "movies": _movies(rng),
        "ratings": ratings,
        "ratings_base": [row for row in ratings[20:] if row not in test_rows]
        + test_rows[:5],
        "ratings_test": [*test_rows, (555, 1, 5, 0), (1, 999, 4, 0), (556, 998, 2, 0)],
        "rating_feed": _generate_feed_events(rng),
        "requests": _generate_requests(rng),
        "rating_lines": [
            (line_number, *line)
            for line_number, line in enumerate(_generate_rating_lines(rng))
        ],
        "movie_lines": [
            (line_number, line.encode("latin-1"))
            for line_number, line in enumerate(_generate_movie_lines())
        ],
        "model_configs": list(enumerate(_generate_model_configs())),
        "stored_models": [
            (PRODUCTION_MODEL, "./m", 3.5),
            (PREVIOUS_MODEL, "./m", 3.25),
            ("../ö {1}*", "./x", 3.0),
        ],
        "user_factors": _factors(rng, [*USERS[:20], *USERS[24:], USER_WITH_TWO_LEFT]),
        "movie_factors": _factors(
            rng, [*LISTED_MOVIES[:50], *LISTED_MOVIES[60:], UNLISTED_MOVIES[0]]
        ),
    }


def _movies(rng: random.Random) -> list[tuple]:
    edge_cases = [
        movie(1, "Émile (1999)", "4-Feb-1971", "drama"),
        movie(1, "Émile (1999)", "4-Feb-1971", "drama"),
        movie(2, "  éMILE   (1999) ", "29-FEB-2000", "war", "action"),
        movie(3, None, "29-Feb-1900"),
        movie(4, "Zebra", "01-Jan-1990", "comedy"),
        movie(4, "apple", "31-dec-1989", "horror"),
        movie(4, None, "1985"),
        movie(5, "Unknown", " 1-Jan-1995", "unknown"),
        movie(6, '"Quoted" \\ a/b\ttab', "1-June-1995", "drama"),
        movie(7, "   ", "1-Xyz-1995", "drama"),
        movie(8, "", "0-Jan-1995", "drama"),
        movie(9, "Apple", "1-Jan-0995", "western"),
        (10, "Odd flags", None, None, None, None, 2, -1, *[None] * 16),
    ]
    remaining_ids = [
        movie_id
        for movie_id in LISTED_MOVIES
        if movie_id not in {row[0] for row in edge_cases}
    ]
    return edge_cases + [
        movie(
            movie_id,
            f"Film {movie_id}",
            f"15-Mar-{rng.randint(1970, 2020)}",
            *rng.sample(GENRES[:6], 2),
        )
        for movie_id in remaining_ids
    ]


def _generate_rating(rng: random.Random, user_ids: list[int], rated_at: int) -> tuple:
    movie_ids = [
        *LISTED_MOVIES[:30],
        *LISTED_MOVIES[52:57],
        *LISTED_MOVIES[60:],
        *UNLISTED_MOVIES,
    ]
    pair = (
        (1, rng.choice(movie_ids[::2]))
        if rng.random() < 0.3
        else (rng.choice(user_ids), rng.choice(movie_ids))
    )
    row = (*pair, rng.choice([1, 2, 3, 3, 4, 4, 5, 5] * 4 + [-1, 0, 10]), rated_at)
    return tuple(None if rng.random() < 0.03 else value for value in row)


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        _generate_rating(rng, USERS, FEED_START_SECONDS - 86_400 * rng.randint(1, 200))
        for _ in range(700)
    ]
    rows += rows[:25] + [(2, 1, 5, FEED_START_SECONDS - 1)] * 14
    rows += [
        (3, 2, 4, rated_at)
        for rated_at in (0, -1, 253_402_300_799, 253_402_300_800, LARGEST, SMALLEST)
    ]
    rows += [
        (USER_WHO_RATED_ALL, movie_id, 3 if movie_id < 40 else None, 5)
        for movie_id in LISTED_MOVIES
    ]
    rows += [
        (USER_WITH_TWO_LEFT, movie_id, 1 if movie_id < 40 else None, 6)
        for movie_id in LISTED_MOVIES[2:]
    ]
    rows += [
        (USER_WITHOUT_MOVIES, None, 5, 7),
        (None, None, None, None),
        (None, 950, 5, 8),
    ]
    rows += [(user_id, 960, 0, 9) for user_id in (4, 5, 6)]
    return [*rows, (60, 800, 5, 1), (61, 800, 4, 1), (61, 801, 4, 1), (800, 802, 2, 1)]


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    delays = [0, 5, 60, 60, 3600, 3601, 86_400, 86_401, -86_400, -86_401, 86_400 * 300]
    events = []
    for _ in range(200):
        offset_seconds = rng.randint(0, 86_400 * 9)
        rating = _generate_rating(
            rng,
            [*USERS[:22], 41, 42],
            FEED_START_SECONDS + offset_seconds - rng.choice(delays),
        )
        events.append((*rating, FEED_START + timedelta(seconds=offset_seconds + 0.75)))
    events += [
        (USER_WITH_TWO_LEFT, movie_id, 4, FEED_START_SECONDS, _feed_timestamp(3))
        for movie_id in LISTED_MOVIES[:2]
    ]
    events += [
        (FEED_ONLY_USER, None, None, None, _feed_timestamp(2)),
        (2, 1, 1, FEED_START_SECONDS - 1, _feed_timestamp(1)),
    ]
    events += [
        (3, 3, 3, LARGEST, _feed_timestamp(1)),
        (3, 4, 3, SMALLEST, _feed_timestamp(1)),
    ]
    rows = [(event_id, *event) for event_id, event in enumerate(events, start=-5)]
    return rows + rows[::7]


def _generate_requests(rng: random.Random) -> list[tuple]:
    request_types = ["recommend", "top_movies", "user_ratings"] * 5 + [
        "Recommend",
        "top_movies ",
        "",
        None,
    ]
    user_ids = [
        *USERS,
        *[None, 1] * 4,
        USER_WHO_RATED_ALL,
        USER_WITHOUT_MOVIES,
        UNKNOWN_USER,
        41,
    ]
    limits = [None, None, 10, 20, 50, 100, 1, 3, 15, 9, 0, -1, 101]
    requests = [
        (
            *map(rng.choice, (request_types, user_ids, limits)),
            _feed_timestamp(rng.uniform(0, 10)),
        )
        for _ in range(200)
    ]
    for day in (1, 2, 3, 4):
        requests += [
            ("recommend", user_id, 5, _feed_timestamp(day))
            for user_id in (FEED_ONLY_USER, USER_WITH_TWO_LEFT)
        ]
    requests += [
        ("user_ratings", UNKNOWN_USER, None, _feed_timestamp(1)),
        ("recommend", UNKNOWN_USER, None, _feed_timestamp(1)),
    ]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return rows + rows[::9]


def _factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate random biases and factors in multiples of 0.25 so that scores are exact and often tie."""
    rows = [
        (
            model_name,
            key,
            rng.randint(-4, 4) / 4,
            [rng.randint(-4, 4) / 4 * (key != 7) for _ in range(n_factors)],
        )
        for model_name, n_factors in ((PRODUCTION_MODEL, 3), (PREVIOUS_MODEL, 18))
        for key in ids
    ]
    return [*rows, ("../ö {1}*", 1, 0.1, [0.3]), ("never registered", 1, 0.0, [1.0])]


def _generate_rating_lines(rng: random.Random) -> list[tuple[str, str]]:
    valid_lines = [
        f"{rng.randint(1, 9)}\t{rng.randint(1, 30)}\t{rng.randint(1, 5)}\t881250949"
        for _ in range(90)
    ]
    edge_cases = [
        "user_id\tmovie_id\trating\ttimestamp",
        "",
        "\r",
        "1\t2\t3\t4\r",
        "\t\t\t",
        "1\t31\t\t",
        "+1\t-2\t0000000000000000000000003\t-0",
        f"{LARGEST}\t{SMALLEST}\t2147483647\t4294967295",
        f"{LARGEST + 1}\t2\t3\t4",
        "1\t2\t2147483648\t4",
        " 1\t2\t3\t4",
        "1\t2\t3.5\t4",
        '1\t2\t3\t"4"',
        "1\t2\t3\t٤",
        "1\t2\t3\t4\u0085",
        "1,2,3,4",
        "1\t2\t3",
        "1\t2\t3\t4\t",
    ]
    base_lines = ["1\t4294967296\t\t1.5", "2\t3\t\t-7"]
    return (
        [("rating", line) for line in valid_lines + edge_cases]
        + [("base", line) for line in base_lines]
        + [("test", "junk")]
    )


def _generate_movie_lines() -> list[str]:
    def format_line(movie_id: object, title: str, first_flag: object = 0) -> str:
        return (
            f"{movie_id}|{title}|01-Jan-1995||http://films.example/{first_flag}|{first_flag}"
            + "|1" * 18
        )

    return [
        "|".join(TABLE_SCHEMAS["movies"]),
        *[format_line(movie_id, f"Film {movie_id}") for movie_id in range(11, 32)],
        format_line(1, "Old title"),
        format_line(1, "Émile (1999)") + "\r",
        format_line(2, ""),
        format_line(3, ""),
        format_line("+004", ' "Ã©" \\N \x85 ÿ '),
        format_line(5000, "New", ""),
        format_line(5000, "Newer", -7),
        format_line("", "No id"),
        format_line("x", "Word for id"),
        format_line(LARGEST + 1, "Huge id"),
        format_line(6, "Pipe | inside"),
        format_line(7, "Word for flag", "yes"),
        format_line(8, "Huge flag", 2**31),
        "9|Cut",
        "",
    ]


def _generate_model_configs() -> list[str]:
    def make_config(**overrides: object) -> str:
        defaults = {
            "created_at": "2024-03-10T02:30:00",
            "model_name": "nightly",
            "model_dir": "./m",
            "test_rmse": 0.9,
        }
        return json.dumps(defaults | overrides, ensure_ascii=False, indent=4)

    return [
        make_config(model_version=1),
        make_config(
            model_version=2.5, created_at="1969-12-31T23:59:59.5", test_rmse=None
        ),
        make_config(
            model_name="Nightly",
            model_version="3.0",
            test_mae=True,
            extra={"model_dir": 1},
        ),
        make_config(model_name=PRODUCTION_MODEL, test_mae=1e-7),
        make_config(model_name=PRODUCTION_MODEL, model_dir="./nächtlich"),
        make_config(model_name="", created_at="2024-02-29T23:59:59.000001"),
        make_config(model_name=None, created_at="2024-01-01T00:00:00.000000"),
        make_config(model_name=17, model_dir=""),
        make_config(model_name="시험"),
        make_config(model_dir=None),
        make_config(model_dir=5),
        *[
            make_config(created_at=value)
            for value in (
                "2023-02-29T00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01 10:00:00",
            )
        ],
        *[
            make_config(created_at=value)
            for value in (
                "2024-01-01T10:00:00Z",
                "2024-01-01T10:00:00.1234567",
                17,
                None,
            )
        ],
        make_config()[:-2],
        make_config() + " and more",
        make_config() + make_config(),
        f"[{make_config()}]",
        make_config().replace('"', "'"),
        "null",
        "",
    ]


def _feed_timestamp(days: float) -> datetime:
    return FEED_START + timedelta(days=days)
