import os

import pyarrow.parquet as pq
import pytest

from issueclock.operators.skew import SAMPLE_INTERVAL_CONF_KEY
from issueclock.session import build_session
from issueclock.sources.warehouse import Warehouse
from tests.support import hostile
from tests.support.transformer import TinyTransformer


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that forces large-data code paths, in a time zone that exposes local-time bugs."""
    session = spark.newSession()
    session.conf.set(SAMPLE_INTERVAL_CONF_KEY, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def encoder_dir(tmp_path_factory, sample_dir):
    """The directory of a full-width (768-dimensional) encoder built on the sample vocabulary."""
    words = pq.read_table(f"{sample_dir}/word_vectors.parquet")["word"].to_pylist()
    return TinyTransformer(tmp_path_factory.mktemp("encoder"), words, 768).folder


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return hostile.write_tables(
        tmp_path_factory.mktemp("hostile"), hostile.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return hostile.write_tables(tmp_path_factory.mktemp("empty"), {})
