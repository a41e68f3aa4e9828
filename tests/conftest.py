import os

import pytest
from pyspark.sql import SparkSession
from loadwright.session import start_session
from loadwright.storage import buckets
from tests.crowding import generate_dense_tables
from tests.spoiling import generate_dirty_tables

# Tests run many tiny jobs that don't benefit from the optimizing JIT compiler or a task per core.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.driver.memory": "2g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def spoiled_dir(data_dir, tmp_path_factory) -> str:
    return generate_dirty_tables(data_dir, tmp_path_factory.mktemp("spoiled"))


@pytest.fixture(scope="session")
def crowded_dir(data_dir, tmp_path_factory) -> str:
    return generate_dense_tables(data_dir, tmp_path_factory.mktemp("crowded"))


@pytest.fixture(params=["data_dir", "spoiled_dir", "crowded_dir"])
def any_data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_buckets(monkeypatch) -> None:
    monkeypatch.setattr(buckets, "SMALLEST_SPLIT", 1)
