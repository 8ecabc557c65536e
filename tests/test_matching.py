"""Matching of controls against one pair after the other.  All people are made up for the test."""

from collections import Counter

import numpy as np
import pytest

from cohortspark.operators.matching import closest_first, match_controls


def one_after_the_other(cases, controls):
    """The closest pair of points is served until nothing is wanted or left."""
    cases, controls, served = dict(cases), dict(controls), Counter()
    while any(cases.values()) and any(controls.values()):
        _, a, b = min((abs(a - b), a, b) for a in cases if cases[a] for b in controls if controls[b])
        cases[a] -= 1
        controls[b] -= 1
        served[a, b] += 1
    return served


@pytest.mark.parametrize("seed", range(30))
def test_flows_equal_sequential_greedy(seed):
    random = np.random.default_rng(seed)
    draw = lambda n, most: {int(x): int(random.integers(0, most)) for x in random.integers(0, 60, n)}
    cases, controls = draw(8, 9), draw(15, 6)
    flows = Counter()
    for a, b, n in closest_first(cases, controls):
        flows[a, b] += n
    assert flows == one_after_the_other(cases, controls)


def test_people_are_dealt_out_once_and_evenly(spark):
    random = np.random.default_rng(1)
    people = [(i, i % 11 == 0, float(round(random.random() * 0.02, 3))) for i in range(600)] + [(900, True, None), (901, False, None)]
    rows = match_controls(spark.createDataFrame(people, "eid long, is_case boolean, score double"), [3, 40], precision=1e-4).toPandas()
    score = {p[0]: p[2] for p in people}
    n_cases = Counter(round(p[2] * 1e4) for p in people if p[1] and p[2] is not None)
    controls = Counter(round(p[2] * 1e4) for p in people if not p[1] and p[2] is not None)
    for k, own in rows.groupby("ratio"):
        assert own["control_id"].is_unique and not own["control_id"].map(lambda i: people[i][1]).any()
        assert all(score[a] == x and score[b] == y for a, b, x, y in own[["case_id", "control_id", "case_score", "control_score"]].itertuples(index=False))
        got = Counter(zip((own["case_score"] * 1e4).round().astype(int), (own["control_score"] * 1e4).round().astype(int)))
        assert got == one_after_the_other({p: k * n for p, n in n_cases.items()}, controls)
        of_each = own.groupby("case_id").size()
        assert of_each.max() <= k
        by_score = of_each.groupby(lambda i: score[i])
        assert (by_score.max() - by_score.min()).max() <= 1


def test_no_cases(spark):
    assert match_controls(spark.createDataFrame([(1, False, 0.5)], "eid long, is_case boolean, score double"), [2]).collect() == []
