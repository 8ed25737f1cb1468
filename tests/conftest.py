import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_dir(scale: str = "sf0.01") -> str:
    """A folder of the landing-zone tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("haulage-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haulage-ckpt-"))
    yield session


@pytest.fixture()
def workdir():
    """A fresh scratch folder per test."""
    return tempfile.mkdtemp(prefix="haulage-test-")
