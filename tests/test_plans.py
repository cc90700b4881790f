"""Physical-plan properties of the flagship job: the event filter and the
column list reach the Parquet scan, no Python runs, and the shuffles are
the two the skew-safe layout calls for."""

import contextlib
import io
import re

from clickloom.plans import reports


def plan_text(df) -> str:
    """Physical plan after running the query (AQE's final plan)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_page_sets_plan(spark, data_dir):
    df = reports.page_sets(spark, f"{data_dir}/sf0.01")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,pageview)]" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["name", "profile_id", "properties"]
    assert "EvalPython" not in plan
    # The executed adaptive plan lists its final and initial forms.
    shuffles = sorted(set(re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)))
    assert len(shuffles) == 2
    # One shuffle on the whole (profile, url, flag) triple, one per group.
    assert sorted("pageUrl" in s for s in shuffles) == [False, True]


def test_page_views_keep_codegen(spark, data_dir):
    df = reports.page_counts_direct(spark, f"{data_dir}/sf0.01")
    plan = plan_text(df)
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "EvalPython" not in plan
