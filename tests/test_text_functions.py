import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from windowtally.functions.text import (
    format_word_count, json_envelope, json_message, json_object, json_payload_is_bad, utc_wall_clock, utf8_text,
)
from windowtally.sources.generator import cycle_words


def test_utf8_text_replaces_invalid_bytes_like_python(spark):
    values = [b"vantu\xff\xfe", b"\xc3(melor", b"ok", None, b"\xe2\x82", b"a\xed\xa0\x80b", "😀".encode(),
              b"  sorel\t", b""]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r.s for r in df.select(utf8_text("value").alias("s")).collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in values]


JSON_CASES = [
    ('{"message":"a"}', "a", False),
    ('{"message":"a","x":1}', "a", False),
    ('{"message":"a"} x', None, True),
    ('{"message":"a"}{"b":1}', None, True),
    ('{"message":"a"},{"b":1}', None, True),
    ('{"message":"{}"} ', "{}", False),
    (f'{{"message":"a","x":{"7" * 1001}}}', "a", False),
    ("{}", None, False),
    ('{"message":null}', None, False),
    ('{"Message":"a"}', None, False),
    ('{"message":7}', "7", False),
    ('{"message":true}', "true", False),
    ('{"message":{"a":1}}', '{"a":1}', False),
    ('{"message":["sorel"]}', '["sorel"]', False),
    ('{ "message" : "sorel" }', "sorel", False),
    ('{"message":"quisen","message":"vantu"}', "vantu", False),
    ('{"message":"x","message":null}', None, False),
    ('{"message":"sorel\\u00e9"}', "sorelé", False),
    ('{"message":"  sorel "}', "  sorel ", False),
    ("oops", None, True),
    ("", None, True),
    (None, None, True),
    ('[{"message":"sorel"}]', None, True),
    ("{'message':'sorel'}", None, True),
    ("\ufeff" + '{"message":"sorel"}', None, True),
    ('{"message":"sorel"', None, True),
    ('{"message":NaN}', None, True),
    ('{"message":01}', None, True),
    ('"sorel"', None, True),
    ("7", None, True),
    ("null", None, True),
]


def test_json_message_strict_object_rules(spark):
    df = spark.createDataFrame([(None if p is None else p.encode(),) for p, _, _ in JSON_CASES], "value binary")
    got = df.select(json_message("value").alias("m"), json_payload_is_bad("value").alias("bad")).collect()
    for (payload, message, bad), row in zip(JSON_CASES, got):
        assert (row.m, row.bad) == (message, bad), payload


def test_json_message_strict_mode_fails_on_bad_payload(spark):
    df = spark.createDataFrame([(b'{"message":"a"}',), (b"oops",)], "value binary")
    try:
        df.select(json_message("value", strict=True)).collect()
    except Exception as e:
        assert "malformed JSON payload" in str(e)
    else:
        raise AssertionError("strict decoding accepted a malformed payload")


def test_envelope_round_trip_and_escapes(spark):
    words = ["sit", 'say "hi"', "back\\slash", "tab\there", "é", None]
    df = spark.createDataFrame([(w,) for w in words], "message string")
    rows = df.select("message", json_envelope("message").alias("v")).collect()
    for r in rows:
        assert json.loads(r.v) == {"message": r.message}
        assert r.v == '{"message":' + json.dumps(r.message, ensure_ascii=False) + "}"
    assert rows[0].v == '{"message":"sit"}'
    assert rows[-1].v == '{"message":null}'
    back = spark.createDataFrame([(r.v.encode(),) for r in rows], "value binary").select(
        json_message("value").alias("m")).collect()
    assert [r.m for r in back] == words


def test_keyed_json_uses_sql_timestamps_and_explicit_nulls(spark):
    df = spark.sql(
        "SELECT CAST(0 AS BIGINT) AS total, CAST(NULL AS STRING) AS message, "
        "TIMESTAMP_NTZ '2024-01-01 00:00:05' AS end_time")
    row = df.select(json_object(["end_time", "message"]).alias("k"), json_object(df.columns).alias("v")).first()
    assert row.k == '{"end_time":"2024-01-01 00:00:05","message":null}'
    assert row.v == '{"total":0,"message":null,"end_time":"2024-01-01 00:00:05"}'


def test_word_count_text_is_null_for_null_word(spark):
    df = spark.createDataFrame([("sit", 20), (None, 3)], "message string, total long")
    got = [r.v for r in df.select(format_word_count("message", "total").alias("v")).collect()]
    assert got == ["sit - 20", None]
    assert df.select(F.count("*")).first()[0] == 2


def test_wall_clocks_do_not_depend_on_the_session_zone(spark):
    instants = [1793511000, 1793514600, 1772953200]  # around both clock changes of New York in 2026
    expected = [datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None) for s in instants]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(s,) for s in instants], "s long").select(utc_wall_clock(F.timestamp_seconds("s")).alias("t"))
        assert [r.t for r in df.collect()] == expected
        lists = spark.createDataFrame([(1, "l", 0, "a")], "entry_id long, list_name string, position int, word string")
        words = cycle_words(spark, lists, "l", rows=82, rate=2.7, start="2026-03-08 07:30:00")
        assert words.where("seq = 81").select(F.unix_micros("ts")).first()[0] == 1772955000_000000 + 30_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_come_back_as_written(spark):
    """Payloads are made up; the expected text is what stands after the last field name."""
    cases = {'{"message":1.50}': "1.50", '{"message": 1e2 }': "1e2", '{"message":-0.0,"x":1}': "-0.0", '{"message":"1.50"}': "1.50",
             '{"message":1.50,"message":"1.5"}': "1.5", '{"x":"\\"message\\":2.0","message":2}': "2",
             '{"message":12345678901234567890123}': "12345678901234567890123", '{"message":"3.0 x"}': "3.0 x"}
    frame = spark.createDataFrame([(payload,) for payload in cases], "value string")
    assert {r.value: r.m for r in frame.select("value", json_message("value").alias("m")).collect()} == cases


def test_deeply_nested_fields_are_no_error(spark):
    payload = '{"message":"a","x":' + "[" * 20_000 + "]" * 20_000 + "}"
    frame = spark.createDataFrame([(payload,), (payload[:-1],)], "value string")
    assert [tuple(r) for r in frame.select(json_message("value"), json_payload_is_bad("value")).collect()] == [("a", False), (None, True)]
