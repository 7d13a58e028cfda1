"""The check for lost, invented and duplicated keys."""

from __future__ import annotations

from tieout.operators import quality as Q


def test_stacked_key_checks_run_in_stages_of_their_own(spark):
    expected = spark.createDataFrame([("A",), ("B",), (None,)], "id string")
    output = spark.createDataFrame([("B",), ("B",), ("C",), (None,)], "id string")
    stacked = Q.union_all(Q.check_keys_preserved(step, expected, output) for step in ("one", "two"))
    problems = {("A", "LOST"), ("B", "DUPLICATED"), ("C", "INVENTED"), (None, "LOST"), (None, "INVENTED")}
    rows = [tuple(r) for r in stacked.collect()]
    assert len(rows) == 10 and set(rows) == {(step, *p) for step in ("one", "two") for p in problems}
    plan = stacked._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("REPARTITION_BY_COL") == 2
