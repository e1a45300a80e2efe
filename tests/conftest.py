import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shopledger-test-ckpt-")
    s = (SparkSession.builder.master("local[*]")
         .appName("shopledger-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="shopledger-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
