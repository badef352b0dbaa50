"""Small test corpora. All texts, including the deliberately malformed ones, are synthetic."""

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starfit.concurrency import map_concurrently
from starfit.sources.literal import create_literal_df

DOCS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "n",
    "word",
    "line",
    "node",
    "root",
    "block",
    "start",
    "count",
    "a.b",
    "c`d e",
)

_SYLLABLES = "ka lo mi ren tu sha vor é ñu qui blest dra".split()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_prose(seed, n_words: int) -> str:
    """Generate seeded random text made of short sentences, with a few sentences per line."""
    rng = random.Random(seed)
    words = generate_words(seed, n_words)
    parts = []
    while words:
        length = rng.randint(4, 14)
        parts += [
            " ".join(words[:length]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        del words[:length]
    return "".join(parts).rstrip()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    passage = generate_prose("shared", 70)
    return [
        (-5, None, "a"),
        (-4, "", None),
        (-3, " \t\r\n\x0b\x0c ", "a"),
        (-2, "Solo", "a"),
        (
            -1,
            "  ÉCOLE Straße\u00a0NBSP  \x1c 東京 😀 #1 <b> ▁mark  \x00 trailing ",
            "a",
        ),
        (1000, generate_prose("long", 30_000), "a"),
        (1001, "x" * 70_000, None),
        (1002, "ha " * 400, "b"),
        (1003, passage, "b"),
        (1003, passage, "b"),
        (1003, f"{generate_prose('twin', 40)}\n{passage}", "b"),
        (1004, f"{passage}\n\n{generate_prose('tail', 20)}\n", "b"),
        (None, passage, "b"),
        (None, generate_prose("nameless", 60), None),
        (None, None, None),
        (2**63 - 1, passage.upper(), "b"),
    ]


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and add every column in ``CONFLICTING_COLUMNS``."""
    rows = create_literal_df(spark, rows, schema)
    return rows.repartition(3, rows.columns[0]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def run_concurrently(spark: SparkSession, **jobs: Callable) -> dict:
    """Run small jobs concurrently and return their results by name. Running them serially would underuse the session."""
    return dict(zip(jobs, map_concurrently(spark, lambda job: job(), jobs.values())))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, asserting that column names are unique and the conflicting columns are unchanged."""
    collected = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        record[name] == name for record in collected for name in CONFLICTING_COLUMNS
    )
    return collected


def assert_records_equal(
    actual_records: Iterable[dict], columns: str, expected: Iterable[Sequence]
) -> None:
    """Assert that the records match the expected rows on the space-separated ``columns``, ignoring row order."""
    actual = [
        tuple(record[name] for name in columns.split()) for record in actual_records
    ]
    assert sorted(actual, key=repr) == sorted(map(tuple, expected), key=repr)
