import pytest

from clickloom.operators import pageviews as pv
from tests.helpers import rows_of

DIRS = ["sf0.001", "odd"]


# Hand-made events covering each reading rule of the properties text.
EVENTS = [
    ("u1", "pageview", '{"pageUrl":"/a","pageIsFirstEntry":true}'),
    ("u1", "pageview", '{"pageUrl":"/a","pageIsFirstEntry":true}'),
    ("u1", "pageview", '{"pageIsFirstEntry":"true","pageUrl":"/a","x":1}'),
    ("u1", "pageview", '{"pageUrl":"/b","pageIsFirstEntry":true}'),
    ("u1", "pageview", '{"pageUrl":"/a","pageIsFirstEntry":false}'),
    ("u1", "pageview", '{"pageUrl":"/A","pageIsFirstEntry":false}'),
    ("u1", "PageView", '{"pageUrl":"/x","pageIsFirstEntry":true}'),
    ("u1", None, '{"pageUrl":"/y","pageIsFirstEntry":true}'),
    ("u2", "pageview", '{"pageIsFirstEntry":true}'),
    ("u2", "pageview", '{"pageUrl":null,"pageIsFirstEntry":true}'),
    ("u2", "pageview", '{"pageUrl":"/c"}'),
    ("u3", "pageview", "not json"),
    ("u3", "pageview", None),
    (None, "pageview", '{"pageUrl":"/d","pageIsFirstEntry":false}'),
    ("u4", "pageview", '{"pageUrl":"","pageIsFirstEntry":false}'),
    ("u5", "click", '{"pageUrl":"/z","pageIsFirstEntry":true}'),
    ("u6", "pageview", "{'pageUrl':'/q','pageIsFirstEntry':'True'}"),
    ("u6", "pageview", '{"pageUrl":"/r","pageUrl":"/s","pageIsFirstEntry":1} junk'),
    ("a_b", "pageview", '{"pageUrl":"/k","pageIsFirstEntry":"c"}'),
    ("a", "pageview", '{"pageUrl":"/k","pageIsFirstEntry":"b_c"}'),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, "profile_id string, name string, properties string")


def test_page_sets_rules(events):
    got = {(r[0], r[1]): list(r[2]) for r in pv.page_sets(events).collect()}
    assert got == {
        ("u1", "true"): ["/a", "/b"],
        ("u1", "false"): ["/A", "/a"],
        ("u2", "true"): [],
        ("u2", None): ["/c"],
        ("u3", None): [],
        (None, "false"): ["/d"],
        ("u4", "false"): [""],
        ("u6", "True"): ["/q"],
        ("u6", "1"): ["/r"],
        ("a_b", "c"): ["/k"],
        ("a", "b_c"): ["/k"],
    }


def test_page_counts_keys(events):
    got = sorted(rows_of(pv.page_counts(pv.page_sets(events))), key=repr)
    keys = [r[0] for r in got]
    assert keys.count(None) == 3
    assert keys.count("a_b_c") == 2
    assert ("u1_true", ("f", 2.0)) in got
    assert ("u2_true", ("f", 0.0)) in got


def test_repeats_and_partitioning_change_nothing(events):
    base = sorted(rows_of(pv.page_sets(events)), key=repr)
    doubled = events.unionAll(events).repartition(7)
    assert sorted(rows_of(pv.page_sets(doubled)), key=repr) == base


def test_sizes_sum_to_distinct_non_null_triples(events):
    sizes = pv.page_counts(pv.page_sets(events)).groupBy().sum("size").first()[0]
    triples = pv.distinct_visits(events).where("pageUrl IS NOT NULL").count()
    assert sizes == triples


def test_group_collect_keeps_repeats(events):
    got = {(r[0], r[1]): sorted(r[2]) for r in pv.group_collect(events).collect()}
    assert got[("u1", "true")] == ["/a", "/a", "/a", "/b"]
    assert got[("u2", "true")] == []
