"""Liability-scale correlation against a direct solution of each
variant's 2x2 table in plain Python."""

import math

from cohortspark.operators.causal import liability_correlation


def _direct(lor, af, ncase, ncontrol, prevalence):
    prop = ncase / (ncase + ncontrol)
    o = math.exp(lor)
    a, b, c = o - 1, (af + prop) * (1 - o) - 1, o * af * prop
    if abs(a) < 1e-15:
        roots = [-c / b]
    else:
        d = math.sqrt(max(0.0, b * b - 4 * a * c))
        roots = [(-b - d) / (2 * a), (-b + d) / (2 * a)]
    for z in roots:
        cells = [z, prop - z, af - z, 1 + z - af - prop]
        if all(x >= -1e-12 for x in cells):
            pop = (af - z) / (1 - prop) * (1 - prevalence) + z / prop * prevalence
            vg = lor * lor * pop * (1 - pop)
            return math.copysign(math.sqrt(vg / (vg + math.pi ** 2 / 3)), lor) if lor else 0.0
    return None


def test_matches_direct_solution(spark):
    rows = [(1, 0.3, 0.2), (2, -0.5, 0.45), (3, 0.0, 0.1), (4, 1.2, 0.01), (5, -2.0, 0.9),
            (6, None, 0.3), (7, 0.2, None)]
    df = spark.createDataFrame(rows, "id int, lor double, af double")
    out = {r["id"]: r["r"] for r in liability_correlation(df, "lor", "af", 4142, 30772,
                                                          1 / 543).collect()}
    for i, lor, af in rows:
        want = None if lor is None or af is None else _direct(lor, af, 4142, 30772, 1 / 543)
        if want is None:
            assert out[i] is None
        else:
            assert math.isclose(out[i], want, rel_tol=1e-9, abs_tol=1e-12), (i, out[i], want)
