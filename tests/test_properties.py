"""Properties of sliding-window counts over random inputs.

Window totals add up to every timed row times the windows covering it, word
counts add up to their window's total, a term's match count equals its word
count, and neither the pane plan nor the input's partitioning changes any
count. Spark's results are compared with a brute-force count in Python.
"""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from windowtally.operators.windows import Sliding, window_counts, window_matches

# Small made-up vocabulary with case, punctuation, the empty word and a null.
WORDS = ["sit", "Sit", "sit.", "", "dolorem", "é", None]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(WORDS),
        st.one_of(st.none(), st.integers(min_value=-40_000_000, max_value=200_000_000)),
    ),
    min_size=0,
    max_size=60,
)
shapes = st.sampled_from([(10, 5), (60, 5), (15, 5), (10, 10), (7, 3)])

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])


def to_df(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, "message string, us long").select(
        "message", F.timestamp_micros("us").alias("ts"))
    return df.repartition(partitions) if partitions > 1 else df


def brute(rows, size_s, slide_s):
    """(window start us, message) -> rows, by visiting every window that covers each row."""
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    out = collections.Counter()
    for message, us in rows:
        if us is None:
            continue
        start = us - (us % slide)
        while start > us - size:
            out[(start, message)] += 1
            start -= slide
    return out


def collected(df, by_message=True):
    out = {}
    for r in df.select(F.unix_micros("window_start").alias("s"), *(["message"] if by_message else []),
                       "total").collect():
        out[(r.s, r.message) if by_message else r.s] = r.total
    return out


@SLOW
@given(rows=rows_strategy, shape=shapes)
def test_word_counts_equal_brute_force_and_sum_to_window_totals(spark, rows, shape):
    size, slide = shape
    windows = Sliding(f"{size} seconds", f"{slide} seconds")
    df = to_df(spark, rows)
    per_word = collected(window_counts(df, windows, by=["message"], count="rows"))
    assert per_word == dict(brute(rows, size, slide))

    totals = collected(window_counts(df, windows, count="rows"), by_message=False)
    summed = collections.Counter()
    for (s, _), n in per_word.items():
        summed[s] += n
    assert totals == dict(summed)
    if size % slide == 0:
        timed = sum(1 for _, us in rows if us is not None)
        assert sum(totals.values()) == timed * (size // slide)


@SLOW
@given(rows=rows_strategy, shape=shapes, term=st.sampled_from(["sit", "", "é"]))
def test_matches_equal_the_terms_word_count(spark, rows, shape, term):
    size, slide = shape
    windows = Sliding(f"{size} seconds", f"{slide} seconds")
    df = to_df(spark, rows)
    matches = collected(window_matches(df, term, windows), by_message=False)
    expected = {s: n for (s, m), n in brute(rows, size, slide).items() if m == term}
    assert matches == expected


@SLOW
@given(rows=rows_strategy, shape=shapes, partitions=st.integers(min_value=2, max_value=7))
def test_partitioning_changes_no_count(spark, rows, shape, partitions):
    size, slide = shape
    windows = Sliding(f"{size} seconds", f"{slide} seconds")
    one = collected(window_counts(to_df(spark, rows), windows, by=["message"], count="messages"))
    many = collected(window_counts(to_df(spark, rows, partitions), windows, by=["message"], count="messages"))
    assert one == many
    expected = {k: (0 if k[1] is None else n) for k, n in brute(rows, size, slide).items()}
    assert one == expected
