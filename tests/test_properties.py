"""Property tests of the hierarchy counts on generated key sets."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tierline.operators.summary import (distinct_hierarchy_counts, hierarchy_counts,
                                        hierarchy_counts_by_window)

KEYS = "nm_country string, nm_state string, nm_city string, tp_place string"
ARGS = (["nm_country", "nm_state", "nm_city"], "tp_place", ["country", "state", "city"], "type")

# Small alphabets so that keys repeat, names recur under other parents, and
# NULL appears in every position.
value = st.sampled_from(["A", "B", " a", "Ä", None])
row = st.tuples(value, value, value, st.sampled_from(["micro", "pub", "Micro", None]))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_plans_agree_and_laws_hold(spark, rows):
    df = spark.createDataFrame(rows, KEYS)
    joined = sorted(tuple(map(str, r)) for r in hierarchy_counts(df, *ARGS).collect())
    windowed = sorted(tuple(map(str, r)) for r in hierarchy_counts_by_window(df, *ARGS).collect())
    assert joined == windowed and len(joined) == len(rows)
    for r in hierarchy_counts(df, *ARGS).collect():
        w1, w2, w3, w4, w5, w6, w7 = r[4:]
        assert 1 <= w1 <= w2 <= w3 <= w7 and w4 <= w5 <= w6
        assert w1 <= w4 and w2 <= w5 and w3 <= w6
    distinct = distinct_hierarchy_counts(df, *ARGS).collect()
    assert sum(r["qt_rows"] for r in distinct) == len(rows)
    assert Counter(tuple(r[:4]) for r in distinct) == Counter(set(rows))
