"""Value histories, watermark delay costs and repaired JSON topics, compared with plain Python."""

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from windowtally.functions.text import mended_json
from windowtally.operators.compaction import value_history
from windowtally.plans import audits


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stretches(records):
    """(topic, partition, key, first offset) -> value, start, end and versions of each stretch of equal values."""
    by_key = collections.defaultdict(list)
    for r in sorted(records, key=lambda r: r["offset"]):
        by_key[r["topic"], r["partition"], r["key"]].append(r)
    found = {}
    for key, versions in by_key.items():
        i = 0
        while i < len(versions):
            j = i
            while j < len(versions) and versions[j]["value"] == versions[i]["value"]:
                j += 1
            if versions[i]["value"] is not None:
                end = versions[j]["timestamp"] if j < len(versions) else None
                found[*key, versions[i]["offset"]] = (versions[i]["value"], versions[i]["timestamp"], end, j - i)
            i = j
    return found


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("block", [3, 1 << 16])
def test_history_matches_plain_python(spark, request, tables, block):
    folder = request.getfixturevalue(tables)
    history = value_history(spark.read.parquet(f"{folder}/keyed_records.parquet"), block).select(
        "topic", "partition", "key", "first_offset", "value", F.unix_micros("valid_from").alias("a"), F.unix_micros("valid_to").alias("b"), "versions")
    micros = {key: (value, *(t and round(t.timestamp() * 1e6) for t in (start, end)), n)
              for key, (value, start, end, n) in stretches(table(folder, "keyed_records")).items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in history.collect()} == micros


def brute_costs(records, delays):
    positions = {(r["topic"], r["partition"], r["offset"]): round(r["timestamp"].timestamp() * 1e6) for r in records}
    costs = {(topic, delay): [0, 0, 0, 0, set()] for topic, _, _ in positions for delay in delays}
    newest = {}
    for (topic, partition, offset), us in sorted(positions.items()):
        mark = newest.get((topic, partition))
        ends = range(us // 5_000_000 * 5_000_000 + 5_000_000, us // 5_000_000 * 5_000_000 + 60_000_001, 5_000_000)
        for delay in delays:
            row = costs[topic, delay]
            row[0] += 1
            if mark is not None:
                lost = [end for end in ends if end <= mark - delay * 1_000_000]
                row[1] += us < mark - delay * 1_000_000
                row[2] += bool(lost)
                row[3] += len(lost)
                row[4].update(lost)
        newest[topic, partition] = us if mark is None else max(mark, us)
    return {key: (*row[:4], len(row[4])) for key, row in costs.items()}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_delay_costs_match_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    records = table(folder, "word_records") + table(folder, "json_records")
    expected = brute_costs(records, (0, 5, 10, 20, 60, 300, 1800))
    assert {(r.topic, r.delay_s): tuple(r)[2:] for r in audits.watermark_delay_costs(spark, folder).collect()} == expected


def test_damaged_payloads_are_mended_by_one_change(spark):
    """All payloads are made up; most are deliberately damaged."""
    cases = {'{"message":"a"}': '{"message":"a"}', '﻿{"message":"a"}': '{"message":"a"}', '{"message":"a"': '{"message":"a"}',
             ' [ {"message":"a"} ]\n': '{"message":"a"}', "{'message':'a'}": '{"message":"a"}', '[{"message":"a"},{"message":"b"}]': None,
             '{"message":"a': None, "﻿{'message':'a'}": None, "": None, "[]": None, "word": None, "{'message':\"it's\"}": None,
             '[{"a":"}]"}]': '{"a":"}]"}'}
    frame = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.mended for r in frame.select("text", mended_json(F.col("text")).alias("mended")).collect()} == cases
