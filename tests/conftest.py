import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_forum import generate_edge_case_tables
from tests.support import write_tables
from threadlens.plans.corpus import Corpus

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def checkpoint_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.getbasetemp() / "checkpoints")


@pytest.fixture(scope="session")
def spark(checkpoint_folder):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", checkpoint_folder)
        .config("spark.driver.memory", "6g")
        # The optimizing JIT and call-site capture aren't worth the overhead for many tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_folder) -> Corpus:
    return Corpus(spark, sample_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> Corpus:
    return Corpus(spark, awkward_folder)
