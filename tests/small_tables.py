"""Small test datasets of the standard tables. All rows are synthetic, and the corrupt ones are intentional."""

import datetime
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starfit.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

EDGE_CASE_GENRES = (
    "Drama",
    "Comedy",
    "Drama",
    "Comedy|Drama",
    "Drama|Comedy",
    "drama",
    "Drama ",
    "",
    None,
    "Drama||Drama",
    "Mélo",
    "Mélo",
    "\U0001f39e|～",
)
EDGE_CASE_TITLES = (
    '"Open quote',
    "a, b: c",
    " padded\t",
    "",
    None,
    "back\\slash",
    "ヴォ (1999)",
    "twin",
    "twin",
)
INVALID_RATINGS = (
    (None, 1, 3.0, 5),
    (1, None, 3.0, 5),
    (1, 1, None, 5),
    (1, 1, 3.0, None),
    (1, 1, math.nan, 5),
    (1, 1, math.inf, 5),
    (1, 1, 0.0, 5),
    (1, 1, 5.5, 5),
    (777, 777, -1.0, 5),
)


def write_parquet(path: Path, rows: Sequence[Sequence], schema: str) -> None:
    """Write rows to a single Parquet file using a Spark DDL schema string."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )


def make_feed_message(
    message_id: int, user_id, item_id, rating, ts, delay: float = 0
) -> tuple:
    """Build a rating feed row logged ``delay`` seconds after its event time."""
    return (
        message_id,
        user_id,
        item_id,
        rating,
        ts,
        _EPOCH + datetime.timedelta(seconds=(ts or 0) + delay),
    )


def write_tables(
    output_dir: Path, ratings: Sequence[tuple], movies: Sequence[tuple]
) -> str:
    """Write ratings, movies and the four tables derived from them, and return the directory path."""

    def format_line(row: tuple) -> str:
        return "::".join("" if field is None else str(field) for field in row)

    delays = (0, 86400, 86400.5, 10**7)
    feed = [
        make_feed_message(index, *row, delays[index % 4])
        for index, row in enumerate(ratings[::3])
    ]
    feed += [
        make_feed_message(-1 - index, 10**6 + index, 1, 4.0, index * 1920)
        for index in range(min(3, len(movies)))
    ]
    requests = [(user_id, item_id, ts) for user_id, item_id, _, ts in ratings[::5]]
    requests += [
        (user_id, movie[0], ts)
        for movie in movies
        for user_id, ts in ((1, -1), (None, None))
    ]
    tables = {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed + feed[::4],
        "score_requests": [(index, *request) for index, request in enumerate(requests)],
        "rating_lines": [
            (("", "_a/b.dat", "c d.dat")[index % 3], format_line(row))
            for index, row in enumerate(ratings)
        ],
        "movie_lines": [
            ("catalog.dat", format_line(row))
            for row in [*movies, *((row[0], "A::B", "") for row in movies[:2])]
        ],
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(output_dir)


def awkward(output_dir: Path) -> str:
    """Write an edge-case dataset with extreme IDs and timestamps, ratings off the half-star scale and unusual genres.

    One duplicated rating makes up about a third of all rows to create data skew.
    """
    rng = random.Random(5)
    users = [-(2**63), 2**63 - 1, -3, *range(37)]
    items = [-(2**63), 2**63 - 1, 2**53 + 1, *range(45)]
    base_timestamps = [
        -(2**31),
        2**31 - 4000,
        -2000,
        0,
        43199,
        1045071094 - 1920,
        1100000000,
    ]
    item_means = {item: rng.gauss(3.3, 0.6) for item in items}
    ratings = []
    for popularity, item in enumerate(items):
        for _ in range(1 + popularity):
            user = users[int(len(users) * rng.random() ** 2)]
            rating = min(
                5.0,
                max(
                    0.5,
                    item_means[item]
                    + (user % 3 - 1) * (0.3 + item % 2)
                    + rng.gauss(0, 0.6),
                ),
            )
            ts = rng.choice(base_timestamps) + rng.choice(
                (0, 1, 1920, 1921, rng.randrange(3999))
            )
            ratings.append(
                (
                    user,
                    item,
                    round(rating, 3) if rng.random() < 0.1 else round(rating * 2) / 2,
                    ts,
                )
            )
    ratings += [(9, 20, 3.5, 1100000000)] * (len(ratings) // 2)
    ratings += [
        (1000 + index, rng.choice(items), 5.0, index * 10**5) for index in range(40)
    ]
    ratings += [(5, 2000 + index, 5.0, 0) for index in range(15)]
    ratings += ratings[::25] + list(INVALID_RATINGS)
    rng.shuffle(ratings)
    catalog_ids = [*items[:-4], 2000, 2001, 3000, 3001]
    movies = [
        (
            item,
            rng.choice(EDGE_CASE_TITLES),
            EDGE_CASE_GENRES[index % len(EDGE_CASE_GENRES)],
        )
        for index, item in enumerate(catalog_ids)
    ]
    return write_tables(output_dir, ratings, [*movies, (3002, "Never rated", "Unseen")])


def strangers(output_dir: Path) -> str:
    """Write a dataset of three equal ratings that share no user or item, so none can be held out."""
    return write_tables(
        output_dir,
        [(1, 1, 4.0, 0), (2, 2, 4.0, 10**8), (3, 3, 4.0, 10**8)],
        [(1, "One", "Drama")],
    )


def unusable(output_dir: Path) -> str:
    """Write a dataset with only invalid ratings and an empty catalog."""
    return write_tables(output_dir, INVALID_RATINGS, [])
