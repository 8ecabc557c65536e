"""Long rows of the wide assay table."""

import contextlib
import io

from cohortspark.sources import assay_long


def test_long_assay_rows_are_made_in_many_tasks(spark):
    wide = spark.createDataFrame([(1, 0.5, None), (2, float("nan"), 3.0)],
                                 "eid long, olink_instance_0_a double, olink_instance_0_b double")
    long = assay_long(wide.coalesce(1))
    assert {tuple(r) for r in long.collect()} == {(1, "a", 0.5), (2, "b", 3.0)}
    with contextlib.redirect_stdout(io.StringIO()) as said:
        long.explain()
    assert "hashpartitioning(eid" in said.getvalue()
