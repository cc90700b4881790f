from clickloom.functions.json import json_field
import datetime as dt

from clickloom.functions import json_literal, referrer_host


def test_referrer_host(spark):
    # Made-up referrers.
    rows = [("https://Mail.Example.org/x?y",), ("android-app://launcher.example",), ("no scheme",), ("",), ("a://b://c/d",)]
    df = spark.createDataFrame(rows, "r string")
    assert [x.h for x in df.select(referrer_host("r").alias("h")).collect()] == [
        "mail.example.org", "launcher.example", None, None, "b:"]


def test_json_field_takes_the_first_of_repeated_keys(spark):
    # Made-up properties with a repeated key.
    rows = [('{"a":null,"b":1,"a":"x"}',), ('{"a":"y","a":"x"}',), ("{'a':'z'} rest",), ("[1]",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    assert [r[0] for r in df.select(json_field("p", "a")).collect()] == [None, "y", "z", None, None]


def test_numbers_stay_as_written(spark):
    texts = {
        '{"durationMs": 1.50}': "1.50", '{"durationMs":1e3,"x":1}': "1e3", '{"x":{"durationMs":7},"durationMs":-0.10}': "-0.10",
        '{"durationMs":"2.50"}': "2.50", "{'durationMs':12}": "12", '{"durationMs":true}': "true", '{"durationMs":"1-2"}': "1-2",
        '{"durationMs":12345678901234567890}': "12345678901234567890", '{"x":1}': None, "none": None, '{"durationMs":3.0} tail': "3.0",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_literal("t", "durationMs").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts
