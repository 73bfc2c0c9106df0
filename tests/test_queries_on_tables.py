"""Query plans over the given tables, checked against brute-force Python and reference SQL."""

import collections
import datetime as dt
import json
import math
import os
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from windowtally.plans import (
    audits, publish, streams, vocabulary, window_counts,
)

UTC = dt.timezone.utc
TEXT = "wordstream.text"


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def micros(ts):
    return None if ts is None else int((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))


def text_of(b):
    return None if b is None else b.decode("utf-8", "replace")


def _no_constants(name):
    raise ValueError(name)


def json_message_py(b):
    """Strict decoding by Python's own parser: (message, bad)."""
    if b is None or len(b) == 0:
        return None, True
    try:
        value = json.loads(b.decode("utf-8"), parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return None, True
    if not isinstance(value, dict):
        return None, True
    m = value.get("message")
    if m is None or isinstance(m, str):
        return m, False
    return json.dumps(m, separators=(",", ":"), ensure_ascii=False), False


def windows_of(us, size_us, slide_us):
    start = us - (us % slide_us)
    while start > us - size_us:
        yield start, start + size_us
        start -= slide_us


def spark_end_us(value):
    """Collected timestamps (instant or zoneless UTC) as epoch microseconds."""
    if value.tzinfo is None:
        return int((value - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    return micros(value)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, data_root):
    if request.param == "small":
        return small_tables
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def text_rows(tables):
    return [r for r in load(tables, "word_records") if r["topic"] == TEXT]


@pytest.fixture(scope="module")
def json_rows(tables):
    return load(tables, "json_records")


def brute_word_counts(rows, size_us, slide_us, messages=False, decode=text_of):
    out = collections.Counter()
    for r in rows:
        if r["timestamp"] is None:
            continue
        m = decode(r["value"])
        for _, end in windows_of(micros(r["timestamp"]), size_us, slide_us):
            out[(end, m)] += 0 if (messages and m is None) else 1
    return out


def test_word_row_counts_match_brute_force(spark, tables, text_rows):
    got = window_counts.window_word_row_counts(spark, tables).collect()
    got = collections.Counter({(spark_end_us(r.window_end), r.message): r.total for r in got})
    assert got == brute_word_counts(text_rows, 10_000_000, 5_000_000)


def test_top_k_queries_match_brute_force(spark, tables, text_rows):
    counts = brute_word_counts(text_rows, 10_000_000, 5_000_000)
    def order(item):
        (end, m), n = item
        return (-end, -n, m is None, (m or "").encode())
    top = sorted(counts.items(), key=order)[:10]
    got = window_counts.newest_top_k_words(spark, tables).orderBy("rank").collect()
    assert [(spark_end_us(r.window_end), r.message, r.total, r.rank) for r in got] == [
        (e, m, n, i + 1) for i, ((e, m), n) in enumerate(top)]
    lines = [r.value for r in streams.snapshot_top_k(spark, tables).collect()]
    assert sorted(lines, key=str) == sorted(
        [None if m is None else f"{m} - {n}" for (_, m), n in top], key=str)
    per_window = collections.defaultdict(list)
    for (end, m), n in counts.items():
        if m is not None:
            per_window[end].append((-n, m.encode(), m, n))
    expected = {(end, i + 1, m, n) for end, items in per_window.items()
                for i, (_, _, m, n) in enumerate(sorted(items)[:10])}
    got = {(spark_end_us(r.window_end), r.rank, r.message, r.total)
           for r in window_counts.window_top_k_words(spark, tables).collect()}
    assert got == expected


def test_snapshot_total_and_grep_are_newest_windows(spark, tables, text_rows):
    totals = collections.Counter()
    for (end, _), n in brute_word_counts(text_rows, 10_000_000, 5_000_000).items():
        totals[end] += n
    assert [r.value for r in streams.snapshot_total(spark, tables).collect()] == [str(totals[max(totals)])]
    matches = collections.Counter({end: n for (end, m), n in
                                   brute_word_counts(text_rows, 10_000_000, 5_000_000).items() if m == "sorel"})
    expected = [str(matches[max(matches)])] if matches else []
    assert [r.value for r in streams.snapshot_grep(spark, tables).collect()] == expected


def closed(counter, rows, delay_us=5_000_000):
    newest = max(micros(r["timestamp"]) for r in rows if r["timestamp"] is not None)
    return {k: v for k, v in counter.items() if (k[0] if isinstance(k, tuple) else k) <= newest - delay_us}


def test_final_jobs_emit_closed_windows(spark, tables, json_rows):
    decode = lambda b: json_message_py(b)[0]
    per_word = brute_word_counts(json_rows, 60_000_000, 5_000_000, messages=True, decode=decode)
    per_word = closed(per_word, json_rows)
    got = {(spark_end_us(r.end_time), r.message): r.total for r in streams.final_word_counts(spark, tables).collect()}
    assert got == per_word
    totals = collections.Counter()
    for (end, _), n in per_word.items():
        totals[end] += n
    got = {spark_end_us(r.end_time): r.total for r in streams.final_total(spark, tables).collect()}
    assert got == dict(totals)
    grep = {end: n for (end, m), n in per_word.items() if m == "sorel"}
    got = {spark_end_us(r.end_time): r.total for r in streams.final_grep(spark, tables).collect()}
    assert got == grep


def test_word_shares_sum_to_one(spark, tables):
    sums = collections.defaultdict(float)
    for r in window_counts.window_word_share(spark, tables).collect():
        sums[r.end_time] += r.share
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for s in sums.values())


def test_word_shares_match_brute_force(spark, tables, text_rows):
    exact = brute_word_counts([r for r in text_rows if r["value"] is not None], 60_000_000, 5_000_000)
    window_n = collections.Counter()
    for (end, _), n in exact.items():
        window_n[end] += n
    got = {(spark_end_us(r.end_time), r.message): (r.total, r.share)
           for r in window_counts.window_word_share(spark, tables).collect()}
    assert set(got) == set(exact)
    for (end, message), n in exact.items():
        total, share = got[(end, message)]
        assert total == n and math.isclose(share, n / window_n[end], rel_tol=1e-12)


def test_cycle_words_follow_the_list(spark, tables):
    lists = load(tables, "word_lists")
    entries = {}
    for e in sorted((e for e in lists if e["list_name"] == "cycle-main"), key=lambda e: e["entry_id"]):
        entries.setdefault(e["position"], e["word"])
    words = [entries[p] for p in sorted(entries)]
    got = publish.cycle_words(spark, tables, rows=1000, rate=7).orderBy("seq").collect()
    start = micros(dt.datetime(2026, 3, 2, 8, tzinfo=UTC))
    assert [(r.seq, r.message, micros(r.ts.replace(tzinfo=UTC))) for r in got] == [
        (i, words[i % len(words)], start + (i * 1_000_000) // 7) for i in range(1000)]


REFERENCE_SQL = {
    "window_row_counts": (window_counts.window_row_counts, window_counts.WINDOW_ROW_COUNTS_SQL),
    "window_message_counts": (window_counts.window_message_counts, window_counts.WINDOW_MESSAGE_COUNTS_SQL),
    "window_match_counts": (window_counts.window_match_counts, window_counts.WINDOW_MATCH_COUNTS_SQL),
    "latest_window_total": (window_counts.latest_window_total, window_counts.LATEST_WINDOW_TOTAL_SQL),
    "sliding_window_assign": (window_counts.sliding_window_assign, window_counts.SLIDING_WINDOW_ASSIGN_SQL),
    "all_topics_window_totals": (window_counts.all_topics_window_totals, window_counts.ALL_TOPICS_WINDOW_TOTALS_SQL),
    "stored_twice_records": (audits.stored_twice_records, audits.STORED_TWICE_RECORDS_SQL),
    "offset_gap_report": (audits.offset_gap_report, audits.OFFSET_GAP_REPORT_SQL),
    "partition_summary": (audits.partition_summary, audits.PARTITION_SUMMARY_SQL),
    "payload_size_summary": (audits.payload_size_summary, audits.PAYLOAD_SIZE_SUMMARY_SQL),
    "producer_record_counts": (audits.producer_record_counts, audits.PRODUCER_RECORD_COUNTS_SQL),
    "late_record_report": (audits.late_record_report, audits.LATE_RECORD_REPORT_SQL),
    "records_per_second": (audits.records_per_second, audits.RECORDS_PER_SECOND_SQL),
    "list_word_counts": (vocabulary.list_word_counts, vocabulary.LIST_WORD_COUNTS_SQL),
    "watch_term_totals": (vocabulary.watch_term_totals, vocabulary.WATCH_TERM_TOTALS_SQL),
    "watch_term_window_counts": (vocabulary.watch_term_window_counts, vocabulary.WATCH_TERM_WINDOW_COUNTS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_queries_equal_reference_sql(spark, tables, name):
    plan, sql = REFERENCE_SQL[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("word_records", "json_records", "keyed_records", "word_lists", "watch_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    expected = collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = collections.Counter(tuple(_norm(v) for v in r) for r in plan(spark, tables).collect())
    assert got == expected


def test_final_variants_match_brute_force(spark, tables, json_rows, text_rows):
    decode = lambda b: json_message_py(b)[0]
    terms = {t["term"] for t in load(tables, "watch_terms") if t["term"] is not None}
    per_word = closed(brute_word_counts(json_rows, 60_000_000, 5_000_000, decode=decode), json_rows)
    expected = {(m, end): n for (end, m), n in per_word.items() if m in terms}
    got = {(r.term, spark_end_us(r.end_time)): r.total for r in streams.final_grep_watch_terms(spark, tables).collect()}
    assert got == expected

    seen, unique = set(), []
    for r in json_rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            unique.append(r)
    dedup = closed(brute_word_counts(unique, 60_000_000, 5_000_000, messages=True, decode=decode), json_rows)
    got = {(spark_end_us(r.end_time), r.message): r.total
           for r in streams.final_word_counts_dedup(spark, tables).collect()}
    assert got == dedup

    text = closed(brute_word_counts(text_rows, 60_000_000, 5_000_000, messages=True), text_rows)
    got = {(spark_end_us(r.end_time), r.message): r.total
           for r in streams.text_final_word_counts(spark, tables).collect()}
    assert got == text


def test_rerun_into_one_sink_equals_one_run(spark, tables):
    once = collections.Counter(tuple(r) for r in streams.final_word_counts(spark, tables).collect())
    twice = collections.Counter(tuple(r) for r in streams.final_word_counts_rerun(spark, tables).collect())
    assert twice == once


def test_watch_term_totals_with_repeated_registrations(spark, tmp_path):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    sec = lambda s: base + dt.timedelta(seconds=s)
    # Made-up registrations: one term three times (once with no time), the empty term, a null term.
    terms = pa.table({
        "term_id": pa.array([1, 2, 3, 4, 5, 6], pa.int64()),
        "term": ["a", "a", "a", "", None, "never"],
        "owner": ["x", "y", None, "x", "y", "x"],
        "added_at": pa.array([sec(10), sec(20), None, sec(0), sec(0), sec(0)], pa.timestamp("us", tz="UTC")),
    })
    words = [("a", 5), ("a", 10), ("a", 15), ("a", 20), ("a", 25), ("a", 75), ("a", 75), ("a", 200), ("a", None), ("", 1),
             ("b", 30), (None, 40)]
    records = pa.table({
        "key": pa.array([None] * len(words), pa.binary()),
        "value": pa.array([None if w is None else w.encode() for w, _ in words], pa.binary()),
        "topic": ["wordstream.text"] * len(words),
        "partition": pa.array([0] * len(words), pa.int32()),
        "offset": pa.array(range(len(words)), pa.int64()),
        "timestamp": pa.array([None if s is None else sec(s) for _, s in words], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(words), pa.int32()),
    })
    pq.write_table(terms, str(tmp_path / "watch_terms.parquet"))
    pq.write_table(records, str(tmp_path / "word_records.parquet"))
    got = {r.term_id: (r.total, r.since_added, None if r.first_seen is None else spark_end_us(r.first_seen))
           for r in vocabulary.watch_term_totals(spark, str(tmp_path)).collect()}
    expected = {}
    for term_id, term, added in zip(terms["term_id"].to_pylist(), terms["term"].to_pylist(),
                                    terms["added_at"].to_pylist()):
        hits = [s for w, s in words if term is not None and w == term]
        since = sum(1 for s in hits if s is not None and added is not None and sec(s) >= added)
        times = [sec(s) for s in hits if s is not None]
        expected[term_id] = (len(hits), since, micros(min(times)) if times else None)
    assert got == expected
