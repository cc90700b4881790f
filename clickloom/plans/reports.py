"""Reports over a folder of tables.

Each function takes a session and a folder holding ``<table>.parquet``
datasets, reads the tables it needs with their declared schemas, and returns
the report as a lazy DataFrame.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import affinity as af
from clickloom.operators import approx as ap
from clickloom.operators import attribution as at
from clickloom.operators import campaigns as ca
from clickloom.operators import events as ev
from clickloom.operators import graph as gr
from clickloom.operators import pages as pg
from clickloom.operators import kv as kvops
from clickloom.operators import pageviews as pv
from clickloom.operators import journeys as jr
from clickloom.operators import learning as ml
from clickloom.operators import profiles as pf
from clickloom.operators import sessions as se
from clickloom.operators import stored_sets as ss
from clickloom.plans.sql import bundled_sql, run_sql
from clickloom.sources import read_table


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_events")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event as stored: all columns, repeated rows included."""
    return read_table(spark, tables_dir, "raw_events", declared=False)


def page_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages per profile and first-entry flag."""
    return pv.page_sets(raw_events(spark, tables_dir))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-set sizes under the ``<profile>_<flag>`` key."""
    return pv.page_counts(pv.page_sets(raw_events(spark, tables_dir)))


def distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.distinct_visits(raw_events(spark, tables_dir))


def group_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.group_collect(raw_events(spark, tables_dir))


def page_counts_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.page_counts_direct(raw_events(spark, tables_dir))


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events whose name is exactly ``pageview``."""
    return pv.page_views(raw_events(spark, tables_dir))


def sql_file_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-set statement from its SQL file, over raw events bound as
    ``_SAMPLE_DATA_``."""
    return run_sql(spark, bundled_sql("page_sets.sql"), {"_SAMPLE_DATA_": raw_events(spark, tables_dir)})


def _events_report(op):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(raw_events(spark, tables_dir))

    report.__doc__ = op.__doc__
    report.__name__ = op.__name__
    return report


def _catalog_report(op):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(raw_events(spark, tables_dir), read_table(spark, tables_dir, "site_pages"))

    report.__doc__ = op.__doc__
    report.__name__ = op.__name__
    return report


event_dedup = _events_report(ev.event_dedup)
event_name_counts = _events_report(ev.event_name_counts)
late_event_report = _events_report(ev.late_event_report)
hourly_pageviews = _events_report(ev.hourly_pageviews)
daily_active_profiles = _events_report(ev.daily_active_profiles)
hot_profiles = _events_report(ev.hot_profiles)
malformed_properties = _events_report(ev.malformed_properties)
property_key_inventory = _events_report(ev.property_key_inventory)
json_extract = _events_report(ev.json_extract)
flag_value_counts = _events_report(ev.flag_value_counts)

page_reach = _events_report(pg.page_reach)
top_pages = _events_report(pg.top_pages)
first_entry_pages = _events_report(pg.first_entry_pages)
referrer_domains = _events_report(pg.referrer_domains)
url_case_variants = _events_report(pg.url_case_variants)
first_entry_conflicts = _events_report(pg.first_entry_conflicts)
pages_per_profile_quantiles = _events_report(pg.pages_per_profile_quantiles)
pages_by_section = _catalog_report(pg.pages_by_section)
unknown_pages = _catalog_report(pg.unknown_pages)
unviewed_catalog_pages = _catalog_report(pg.unviewed_catalog_pages)


def _updates_report(op):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(raw_events(spark, tables_dir), read_table(spark, tables_dir, "profile_updates"))

    report.__doc__ = op.__doc__
    report.__name__ = op.__name__
    return report


events_with_profile_asof = _updates_report(pf.events_with_profile_asof)
pageviews_by_country = _updates_report(pf.pageviews_by_country)
pageviews_segment_cube = _updates_report(pf.pageviews_segment_cube)
profile_activity_stats = _events_report(pf.profile_activity_stats)


def profile_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every profile attribute version."""
    return pf.history_intervals(read_table(spark, tables_dir, "profile_updates"))


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_page_sets")


def latest_prior_page_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.latest_stored_sets(_prior(spark, tables_dir))


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite key, set size and stored_at of every stored page set."""
    return ss.stored_set_sizes(_prior(spark, tables_dir))


def page_set_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages gained and lost per group since the latest stored sets."""
    return ss.page_set_changes(_prior(spark, tables_dir), pv.page_sets(raw_events(spark, tables_dir)))


def kv_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish keys that more than one (profile, flag) group would write."""
    return kvops.key_collisions(page_counts(spark, tables_dir))


def kv_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing page counts to 'pageview' would change in kv_records."""
    records = kvops.kv_records(page_counts(spark, tables_dir), "pageview", "profIsFirst")
    return kvops.kv_diff(read_table(spark, tables_dir, "kv_records"), records, "pageview")


sessions = _events_report(se.sessions)
session_summary = _events_report(se.session_summary)
bounce_rate = _events_report(se.bounce_rate)
page_transitions = _events_report(se.page_transitions)
dwell_time = _events_report(se.dwell_time)
conversion_funnel = _events_report(jr.conversion_funnel)
weekly_retention = _events_report(jr.weekly_retention)
campaign_first_touch = _events_report(jr.campaign_first_touch)


approx_page_reach = _events_report(ap.approx_page_reach)
approx_pages_per_profile = _events_report(ap.approx_pages_per_profile)
approx_pages_quantiles = _events_report(ap.approx_pages_quantiles)
approx_top_pages = _events_report(ap.approx_top_pages)
sampled_page_sets = _events_report(ap.sampled_page_sets)


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over the within-session page transition graph."""
    return gr.page_rank(se.page_transitions(raw_events(spark, tables_dir)))


identity_stitching = _events_report(gr.identity_stitching)


def bot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot score and verdict for every profile, learned from reviewed labels."""
    return ml.bot_classifier(raw_events(spark, tables_dir), read_table(spark, tables_dir, "profile_labels"))


page_clusters = _events_report(ml.page_clusters)
page_recommendations = _events_report(ml.page_recommendations)


retired_page_views = _catalog_report(pg.retired_page_views)
page_affinity = _catalog_report(af.page_affinity)
page_url_resolution = _catalog_report(pg.page_url_resolution)
anonymous_event_attribution = _events_report(at.attribute_anonymous)
campaign_revenue = _events_report(ca.campaign_revenue)
page_view_paths = _events_report(se.page_view_paths)
