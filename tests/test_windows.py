import random

import pytest
from pyspark.sql import functions as F

from windowtally.operators import ranking
from windowtally.operators.windows import Sliding, duration_micros, panes_to_windows, window_counts, window_matches

from tests.conftest import BASE_US, at

# A word cycle made up for these tests, sent once a second.
CYCLE = ["tavi", "melor", "tavi", "Melor", "sorel", "melor", "tavi", "melor."]

SCHEMA = "message string, ts timestamp"


def words_df(spark, rows):
    """(message, seconds after 2024-01-01 or None) pairs as a (message, ts) table."""
    data = [(m, None if s is None else at(s)) for m, s in rows]
    return spark.createDataFrame(data, "message string, us long").select(
        "message", F.timestamp_micros("us").alias("ts"))


def end_of(row, col="window_end"):
    """A window end as whole seconds after 2024-01-01."""
    return int((row[col].timestamp() * 1_000_000 - BASE_US) // 1_000_000)


def ends(rows, col="window_end"):
    return {end_of(r, col): r.total for r in rows}


@pytest.fixture(scope="module")
def cycle(spark):
    return words_df(spark, [(w, s) for s in range(120) for w in CYCLE])


def test_duration_parsing():
    assert duration_micros("10 seconds") == 10_000_000
    assert duration_micros("1 minute") == 60_000_000
    assert duration_micros("500 ms") == 500_000
    assert duration_micros(5) == 5_000_000
    with pytest.raises(ValueError):
        duration_micros("ten seconds")


def test_cycle_totals(spark, cycle):
    short = ends(window_counts(cycle, Sliding("10 seconds", "5 seconds")).collect())
    assert len(short) == 25 and short[5] == 40 and short[125] == 40
    assert all(v == 80 for k, v in short.items() if 10 <= k <= 120)
    long = ends(window_counts(cycle, Sliding("60 seconds", "5 seconds")).collect())
    assert len(long) == 35
    assert all(long[e] == 480 for e in range(60, 121, 5))
    assert sum(long.values()) == 960 * 12


def test_cycle_latest_total_is_partial(spark, cycle):
    latest = ranking.latest_window(window_counts(cycle, Sliding())).collect()
    assert [r.total for r in latest] == [40]


def test_cycle_grep(spark, cycle):
    counts = ends(window_matches(cycle, "melor", Sliding("60 seconds", "5 seconds")).collect())
    assert len(counts) == 35 and all(counts[e] == 120 for e in range(60, 121, 5))
    assert window_matches(cycle, "melo", Sliding()).count() == 0


def test_cycle_word_counts_and_top_k(spark, cycle):
    per_word = window_counts(cycle, Sliding("60 seconds", "5 seconds"), by=["message"])
    assert per_word.count() == 175
    top = ranking.newest_top_k(window_counts(cycle, Sliding(), by=["message"]), 10).collect()
    assert [(r.message, r.total) for r in top] == [
        ("tavi", 15), ("melor", 10), ("Melor", 5), ("melor.", 5), ("sorel", 5),
        ("tavi", 30), ("melor", 20), ("Melor", 10), ("melor.", 10), ("sorel", 10)]


@pytest.fixture(scope="module")
def boundaries(spark):
    return words_df(spark, [("a", 0), ("a", 4.999), ("A", 5), ("a.", 9.999), (None, 10), ("", 10), ("a", None)])


def test_boundaries_nulls_and_case(spark, boundaries):
    w = Sliding()
    assert ends(window_counts(boundaries, w, count="rows").collect()) == {5: 2, 10: 4, 15: 4, 20: 2}
    assert ends(window_counts(boundaries, w, count="messages").collect()) == {5: 2, 10: 4, 15: 3, 20: 1}
    assert ends(window_matches(boundaries, "a", w).collect()) == {5: 2, 10: 2}


def test_global_top_k_spans_windows(spark, boundaries):
    top = ranking.newest_top_k(window_counts(boundaries, Sliding(), by=["message"]), 10).collect()
    got = [(end_of(r), r.message, r.total) for r in top]
    assert got == [(20, "", 1), (20, None, 1), (15, "", 1), (15, "A", 1), (15, "a.", 1), (15, None, 1),
                   (10, "a", 2), (10, "A", 1), (10, "a.", 1), (5, "a", 2)]


def test_null_word_group_counts_zero_messages(spark, boundaries):
    rows = window_counts(boundaries, Sliding(), by=["message"], count="messages").collect()
    nulls = {end_of(r): r.total for r in rows if r.message is None}
    assert nulls == {15: 0, 20: 0}


def brute_force(rows, size_us, slide_us, by_message):
    out = {}
    for message, us in rows:
        if us is None:
            continue
        start = us - (us % slide_us)
        while start > us - size_us:
            key = (start + size_us, message) if by_message else start + size_us
            out[key] = out.get(key, 0) + 1
            start -= slide_us
    return out


@pytest.mark.parametrize("size,slide", [("10 seconds", "5 seconds"), ("60 seconds", "5 seconds"),
                                        ("7 seconds", "3 seconds"), ("5 seconds", "5 seconds")])
def test_pane_counts_equal_brute_force_including_pre_epoch_times(spark, size, slide):
    rnd = random.Random(7)
    words = ["sorel", "Sorel", "", None, "tavi"]
    us_values = [rnd.randint(-200_000_000, 200_000_000) for _ in range(400)] + [-1_000, 0, None, -5_000_000]
    rows = [(rnd.choice(words), u) for u in us_values]
    df = spark.createDataFrame(rows, "message string, us long").select(
        "message", F.timestamp_micros("us").alias("ts"))
    w = Sliding(size, slide)
    for by in (False, True):
        counts = window_counts(df, w, by=["message"] if by else None)
        got = counts.select(F.unix_micros("window_end").alias("e"), "*").collect()
        got = {((r.e, r.message) if by else r.e): r.total for r in got}
        assert got == brute_force(rows, w.size_us, w.slide_us, by)


def test_window_counts_plan_has_no_python(spark, cycle):
    plan = window_counts(cycle, Sliding("60 seconds", "5 seconds"), by=["message"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("block", [1, 3, 1 << 12])
def test_pane_sums_do_not_depend_on_blocks(spark, block):
    windows = Sliding("20 seconds", "5 seconds")
    counts = {(pane, word): pane % 3 for pane in (-6, -5, -1, 0, 1, 4, 5, 6, 7, 20) for word in ("a", None) if word or pane % 2}
    panes = spark.createDataFrame([(p, w, n) for (p, w), n in counts.items()], "_pane long, word string, _n long")
    expected = {}
    for (pane, word), n in counts.items():
        for start in range(pane - 3, pane + 1):
            expected[start, word] = expected.get((start, word), 0) + n
    found = panes_to_windows(panes, windows, ["word"], block).collect()
    assert len(found) == len(expected) and {(r._start, r.word): r.total for r in found} == expected
