"""Decoders and sinks on malformed records, which are made up for the tests."""

import os

from eventide.functions.timefn import epoch_ms
from eventide.operators import decode as dec
from eventide.plans import activity, lines
from eventide.sources.tables import ENVELOPE_SCHEMA
from eventide.streaming.runner import WORK_DIR_CONF, work_root


def envelope(spark, values):
    return spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)


def test_only_one_json_object_is_an_activity_message(spark, tmp_path):
    values = [b'{"userId":5}', b' {"userId": 6, "x": {"y": [1]}} ', b"{'userId':5}", b'{"userId":5}}', b'{"userId":5}{"userId":6}',
              b'{"userId":5},{"userId":6}', b'{"userId":5,"x":NaN}', b"[1]", b"", None, b'{"userId":"5"}', b"{}"]
    envelope(spark, values).write.parquet(str(tmp_path / "activity_topic.parquet"))
    good = {r["offset"]: r["userId"] for r in activity.decode_activity(spark, str(tmp_path)).collect()}
    bad = {r["offset"]: r["reason"] for r in activity.activity_rejects(spark, str(tmp_path)).collect()}
    assert good == {0: 5, 1: 6}
    assert bad == {**{i: "not_json" for i in range(2, 8)}, 8: "empty", 9: "null", 10: "no_user_id", 11: "no_user_id"}


def test_an_event_time_beyond_the_timestamp_range_is_rejected(spark):
    rows = dec.decode_reading_records(envelope(spark, [b"9223372036854775807,5", b"-9223372036854775808,5", b"1000,5"]))
    assert [r["reason"] for r in rows.orderBy("offset").collect()] == ["bad_time", "bad_time", None]
    assert dec.good(rows).select(epoch_ms(rows["event_time"])).first()[0] == 1000


def test_counted_lines_may_hold_carriage_returns(spark, tmp_path):
    texts = ["N\ra", "N\ra", "N 1", "n"]
    spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file_name string, value string") \
        .write.parquet(str(tmp_path / "text_lines.parquet"))
    assert {tuple(r) for r in lines.prefix_count_job(spark, str(tmp_path)).collect()} == {("N\ra", 2), ("N 1", 1)}


def test_each_label_has_a_folder(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(i, None, "f", str(v)) for i, v in enumerate([0, 3, -2])],
                          "line_id long, arrived timestamp, file_name string, value string") \
        .write.parquet(str(tmp_path / "number_lines.parquet"))
    spark.conf.set(WORK_DIR_CONF, str(tmp_path / "work"))
    try:
        rows = {r["label"]: (r["n"], r["total"]) for r in lines.route_number_labels(spark, str(tmp_path)).collect()}
        assert work_root(spark) == str(tmp_path / "work")
    finally:
        spark.conf.unset(WORK_DIR_CONF)
    assert rows == {"even": (2, -2), "odd": (1, 3), "zero": (1, 0), "negative": (1, -2)}
    folders = {d for _, names, _ in os.walk(tmp_path / "work") for d in names if d.startswith("label=")}
    assert folders == {f"label={name}" for name in rows}


def test_plain_and_unusual_activity_payloads_follow_the_same_rules(spark):
    values = {b'{"userId":5,"userId":6}': 6, b'{"userId":5,"a":"b","userId":8}': 8, b'{"userId":05}': None, b'{"userId":-7}': -7,
              b'{"userId":5,"a":01}': None, b'{"userId":5,"a":"b"}': 5, b'{"userId":5}\n': 5, b'{"userId":5} x': None,
              b'{"userId":9223372036854775807}': 2**63 - 1, b'{"userId":9223372036854775808}': None, b'{"userId":5.0}': None}
    rows = dec.decode_activity_records(envelope(spark, list(values))).orderBy("offset").collect()
    assert [r["userId"] for r in rows] == list(values.values())


def test_spaced_and_accented_activity_payloads_need_no_json_parser(spark):
    """Payloads made up for this test; those without a plain form still go to the parser."""
    plain = {'{ "userId" : 9 }': 9, '{"userId":5,"note":"Zoë ☕"}': 5, '{"userId":5,"a":"}{,\x7f"}': 5}
    parsed = {'{"userId":5,"a":"\\""}': 5, '{"userId":5,"a":"\x01"}': None, '{"userId":5,"a":"b"c"}': None, '{ "userId" : 05 }': None}
    rows = dec.activity_times(envelope(spark, [v.encode() for v in [*plain, *parsed]])).collect()
    assert [r["userId"] for r in rows] == [*plain.values(), *parsed.values()]
    texts = spark.createDataFrame([(v,) for v in [*plain, *parsed]], "text string")
    assert [r["text"] for r in texts.where(texts["text"].rlike(dec.PLAIN_ACTIVITY)).collect()] == list(plain)
