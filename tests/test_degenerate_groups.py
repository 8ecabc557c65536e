"""Groups without spread, pairs or calls give nulls and don't stop a job."""
from cohortspark.plans import cohort_tables
from data_folders import data_dir
from pyspark.sql import functions as F


def test_nearest_value_ignores_the_session_time_zone(spark):
    d = data_dir("sf0.001")
    try:
        counts = set()
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counts.add(tuple(cohort_tables.nearest_observation(spark, d).agg(F.count("*"), F.sum("value")).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(counts) == 1
