"""Measurements nearest in time to an index time.  All rows are made up for the test."""

from datetime import datetime

from cohortspark.operators.labs import nearest_values


def test_ties_conflicts_and_people_without_measurements(spark):
    day = lambda d, h=0: datetime(2020, 1, d, h)
    index = spark.createDataFrame([(1, "a", day(10)), (1, "b", day(12)), (2, "a", day(10)), (3, "a", day(10)), (4, "a", day(10))],
                                  "eid long, marker string, index_time timestamp")
    labs = spark.createDataFrame([
        (1, "hdl", 5.0, day(8)), (1, "hdl", 6.0, day(12)), (1, "hdl", 6.0, day(12)),      # both two days from the 10th: the earlier
        (2, "hdl", 1.0, day(10, 1)), (2, "hdl", 2.0, day(10, 1)), (2, "hdl", 3.0, day(1)),  # the nearest time holds two values
        (3, "ldl", 9.0, day(30)), (9, "hdl", 9.0, day(10))], "person_id long, item string, value double, measured_at timestamp")
    got = {(r["eid"], r["marker"]): (r["hdl"] and (r["hdl"]["time"], r["hdl"]["value"]), r["ldl"] and r["ldl"]["value"])
           for r in nearest_values(index, labs, ["hdl", "ldl"]).collect()}
    assert got == {(1, "a"): ((day(8), 5.0), None), (1, "b"): ((day(12), 6.0), None), (2, "a"): ((day(10, 1), None), None),
                   (3, "a"): (None, 9.0), (4, "a"): (None, None)}
