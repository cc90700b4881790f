import pytest

from clickloom.operators import events as ev
from clickloom.operators import pages as pg
from clickloom.plans import reports
from tests.helpers import assert_same

CASES = [
    (reports.event_dedup, ev.EVENT_DEDUP_SQL),
    (reports.event_name_counts, ev.EVENT_NAME_COUNTS_SQL),
    (reports.late_event_report, ev.LATE_EVENT_REPORT_SQL),
    (reports.hourly_pageviews, ev.HOURLY_PAGEVIEWS_SQL),
    (reports.daily_active_profiles, ev.DAILY_ACTIVE_PROFILES_SQL),
    (reports.hot_profiles, ev.HOT_PROFILES_SQL),
    (reports.json_extract, ev.JSON_EXTRACT_SQL),
    (reports.page_reach, pg.PAGE_REACH_SQL),
    (reports.top_pages, pg.TOP_PAGES_SQL),
    (reports.first_entry_pages, pg.FIRST_ENTRY_PAGES_SQL),
    (reports.pages_by_section, pg.PAGES_BY_SECTION_SQL),
    (reports.unknown_pages, pg.UNKNOWN_PAGES_SQL),
    (reports.unviewed_catalog_pages, pg.UNVIEWED_CATALOG_PAGES_SQL),
    (reports.referrer_domains, pg.REFERRER_DOMAINS_SQL),
    (reports.url_case_variants, pg.URL_CASE_VARIANTS_SQL),
    (reports.first_entry_conflicts, pg.FIRST_ENTRY_CONFLICTS_SQL),
    (reports.pages_per_profile_quantiles, pg.PAGES_PER_PROFILE_QUANTILES_SQL),
    (reports.retired_page_views, pg.RETIRED_PAGE_VIEWS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, sf, report, sql):
    tables = f"{data_dir}/{sf}"
    assert_same(report(spark, tables), tables, sql)
