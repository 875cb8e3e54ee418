"""Payload validation, rejection reasons and canonical re-encoding on hand-built records."""

import datetime as dt

from pyspark.sql import functions as F

from roadcast.operators import records as R
from roadcast.schemas import TRAFFIC_RECORDS
from roadcast.session import ensure_settings

T0 = dt.datetime(2026, 3, 9, 12, 0, 0, tzinfo=dt.timezone.utc)

# Made-up broker payloads covering clean, dirty and malformed records.
CASES = [
    ('{"monitor_id":"0005","speed":"042"}', ("0005", 42, None)),
    ('{"speed":"000","monitor_id":"0020","lane":"2"}', ("0020", 0, None)),
    ('{"monitor_id":"0005","speed":42}', ("0005", 42, None)),
    ('{ "monitor_id" : "0005" , "speed" : "070" , "ts" : 1773014813316 }', ("0005", 70, None)),
    ('{"monitor_id":"5","speed":"999"}', ("5", 999, None)),
    ('{"monitor_id":"００４２","speed":"041"}', ("００４２", 41, None)),
    ('{"speed":"1"}', (None, None, "no_monitor")),
    ('{"monitor_id":null,"speed":"1"}', (None, None, "no_monitor")),
    ('{"monitor_id":5,"speed":"1"}', (None, None, "no_monitor")),
    ('{"monitor_id":"0005"}', (None, None, "no_speed")),
    ('{"monitor_id":"0005","speed":null}', (None, None, "no_speed")),
    ('{"monitor_id":"0005","speed":"7.5"}', (None, None, "bad_speed")),
    ('{"monitor_id":"0005","speed":7.5}', (None, None, "bad_speed")),
    ('{"monitor_id":"0005","speed":"-5"}', (None, None, "bad_speed")),
    ('{"monitor_id":"0005","speed":""}', (None, None, "bad_speed")),
    ('{"monitor_id":"0005","speed":"n/a"}', (None, None, "bad_speed")),
    ('{"monitor_id":"0005","speed":"1234567890"}', (None, None, "bad_speed")),
    ("oops", (None, None, "not_json")),
    ("[1,2,3]", (None, None, "not_json")),
    ("null", (None, None, "not_json")),
    ('{"monitor_id":"00', (None, None, "not_json")),
    ("", (None, None, "not_json")),
    (None, (None, None, "not_json")),
]


def _records(spark, values):
    rows = [(0, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TRAFFIC_RECORDS)


def test_validation_cases(spark):
    values = [v for v, _ in CASES]
    out = {r["kafka_offset"]: r for r in R.classify_records(_records(spark, values)).collect()}
    for i, (_, (monitor, speed, reason)) in enumerate(CASES):
        row = out[i]
        assert row["reason"] == reason, (values[i], row)
        if reason is None:
            assert (row["monitor_id"], row["speed"]) == (monitor, speed)


def test_event_time_and_fallback(spark):
    df = _records(spark, ['{"monitor_id":"1","speed":"1","ts":1773014813316}', '{"monitor_id":"1","speed":"1","ts":"17"}'])
    got = {r["kafka_offset"]: r for r in R.valid_readings(df).collect()}
    assert got[0]["has_event_ts"] and got[0]["ts"] == dt.datetime(2026, 3, 9, 0, 6, 53, 316000)
    assert not got[1]["has_event_ts"] and got[1]["ts"] == T0.replace(tzinfo=None)


def test_redelivery_counts_once_and_laws(spark):
    values = [v for v, _ in CASES]
    df = _records(spark, values)
    doubled = df.unionByName(df)
    valid = R.valid_readings(doubled)
    rejected = R.rejected_messages(doubled)
    assert valid.count() + rejected.count() == len(values)
    assert valid.join(rejected, R.RECORD_KEY).count() == 0


def test_canonical_round_trip(spark):
    values = ['{"speed":7,"monitor_id":"0005","ts":1773014813316}', '{"monitor_id":"a\\"b","speed":"1234"}']
    readings = R.valid_readings(_records(spark, values))
    messages = R.canonical_messages(readings)
    got = sorted(r["value"] for r in messages.collect())
    assert '{"monitor_id":"0005","speed":"007","ts":1773014813316}' in got
    again = messages.select(*R.RECORD_KEY, F.lit(T0).alias("kafka_ts"), F.lit(None).cast("string").alias("msg_key"), "value")
    back = R.valid_readings(again).select("kafka_offset", "monitor_id", "speed", "ts")
    assert sorted(back.collect()) == sorted(readings.select("kafka_offset", "monitor_id", "speed", "ts").collect())


def test_odd_payloads(spark):
    """Made-up payloads: text after the object, repeated keys, number literals, digits before a line break."""
    ensure_settings(spark)
    head = '{"monitor_id":"1","speed":'
    cases = {
        head + '4} oops}': (False, None, "not_json"), head + '4}{"x":1}': (False, None, "not_json"), head + '4}],[{}': (False, None, "not_json"),
        head + '4},{"x":1}': (False, None, "not_json"), head + '4,"speed":5} \n': (True, "5", None), head + "7.50}": (True, "7.50", "bad_speed"),
        head + "1e2}": (True, "1e2", "bad_speed"), head + "-0}": (True, "-0", "bad_speed"), head + "40.0}": (True, "40.0", "bad_speed"),
        head + '"042\\n"}': (True, "042\n", "bad_speed"), head + '"042\\u2028"}': (True, "042\u2028", "bad_speed"), head + "true}": (True, "true", "bad_speed"),
    }
    records = _records(spark, list(cases))
    parsed = {r.kafka_offset: (r.is_object, r.speed_text) for r in R.parse_messages(records).collect()}
    reasons = {r.kafka_offset: r.reason for r in R.classify_records(records).collect()}
    assert [(*parsed[i], reasons[i]) for i in range(len(cases))] == list(cases.values())


def test_the_speed_of_the_object_itself_counts(spark):
    """Fields named speed inside other fields, and braces inside texts, lend it neither value nor spelling."""
    head = '{"monitor_id":"1",'
    cases = {
        head + '"speed":40,"x":{"speed":40.0}}': ("40", None), head + '"x":[{"speed":7.5}],"speed":7.50}': ("7.50", "bad_speed"),
        head + '"a":"{","speed":7.50,"b":"}","x":{"y":{"speed":7.5}}}': ("7.50", "bad_speed"), head + '"speed":-0,"x":{"speed":0}}': ("-0", "bad_speed"),
        head + '"speed":0,"x":{"speed":-0}}': ("0", None), head + '"n":"\\"speed\\":1.0 {","speed":1.00}': ("1.00", "bad_speed"),
        head + '"x":{"speed":5}}': (None, "no_speed"), head + '"speed":12345678901234567890}': ("12345678901234567890", "bad_speed"),
    }
    ensure_settings(spark)
    records = _records(spark, list(cases))
    texts = {r.kafka_offset: r.speed_text for r in R.parse_messages(records).collect()}
    reasons = {r.kafka_offset: r.reason for r in R.classify_records(records).collect()}
    assert [(texts[i], reasons[i]) for i in range(len(cases))] == list(cases.values())


def test_only_single_fields_are_asked_for_their_type(spark):
    """The type of a whole payload would spell out all its fields, for every record."""
    plan = R.parse_messages(spark.createDataFrame([], TRAFFIC_RECORDS))._jdf.queryExecution().optimizedPlan().toString()
    assert "struct<monitor_id:variant" in plan.replace(" ", "").lower() or "monitor_id,VariantType" in plan
    assert "OBJECT" not in plan
