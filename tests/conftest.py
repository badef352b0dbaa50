"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from starfit.session import get_session
from starfit.sources.literal import create_literal_df
from starfit.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests import small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        # Fail on a missing join condition instead of producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # The tests run thousands of tiny jobs, so whole-stage codegen and the optimizing JIT are not worth the overhead.
        "spark.sql.codegen.wholeStage": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session(
        "starfit-tests", local_cores=os.cpu_count(), settings=settings
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins and partition coalescing so that query plans match those for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from rows, using the ratings schema by default."""
    return lambda rows, schema=RATINGS_SCHEMA: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def catalog(table):
    """Return a factory that creates a movies DataFrame from a mapping of item IDs to genres."""
    return lambda genres_by_item: table(
        [(item, f"Title {item}", genres) for item, genres in genres_by_item.items()],
        MOVIES_SCHEMA,
    )


@pytest.fixture(scope="session")
def standard() -> str:
    """Return the path to the smallest realistic dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return small_tables.awkward(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def strangers(tmp_path_factory) -> str:
    return small_tables.strangers(tmp_path_factory.mktemp("strangers"))


@pytest.fixture(scope="session")
def unusable(tmp_path_factory) -> str:
    return small_tables.unusable(tmp_path_factory.mktemp("unusable"))
