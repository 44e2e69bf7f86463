"""Results do not depend on input order or partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from taskscope.operators import variables as var

rows_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "a "]),
              st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
    min_size=1, max_size=30)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_latest_value_ignores_order_and_partitioning(spark, rows, seed, parts):
    numbered = [(i + 1, t, n, v) for i, (t, n, v) in enumerate(rows)]
    shuffled = numbered[:]
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "id long, task_id long, name string, value string") \
        .repartition(parts)
    got = {(r.task_id, r.name): (r.value, r.latest_id)
           for r in var.latest_value(df, ["task_id", "name"]).collect()}
    want = {}
    for i, t, n, v in numbered:  # ids ascend, so the last row of a key is its newest
        want[(t, n)] = (v, i)
    assert got == want
