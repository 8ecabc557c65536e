"""Shared Spark session of the tests."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

import cohortspark


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository root
    root = os.path.dirname(os.path.dirname(os.path.abspath(cohortspark.__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    ckpt = tempfile.mkdtemp(prefix="cohortspark-ckpt-")
    s = (SparkSession.builder.master("local[*]")
         .appName("cohortspark-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.driver.memory", "8g")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()
