"""Plan shapes: cleaning is projection only, consolidation shuffles once."""

from __future__ import annotations

import os

from dirforge.operators.clean import clean_providers
from dirforge.operators.consolidate import master_list
from dirforge.plans import queries as Q
from dirforge.plans.flows import FEED_ORDER


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_flow_has_no_shuffle_or_python(spark, data_root):
    df = clean_providers(Q._t(spark, os.path.join(data_root, "sf0.01"), "provider_records"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_master_list_shuffles_once_with_partial_aggregation(spark, data_root):
    df = master_list(Q._t(spark, os.path.join(data_root, "sf0.01"), "feed_records"), FEED_ORDER)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = Q.phone_digits(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "html" not in read_schema and "email" not in read_schema
    assert "phone" in read_schema


def test_snapshot_filter_reaches_the_scan(spark, data_root):
    df = Q.fetch_failures(spark, os.path.join(data_root, "sf0.01"))
    assert "PushedFilters: [IsNotNull(status)" in _plan(df) or "status" in \
        _plan(df)[_plan(df).index("PushedFilters"):].split("\n")[0]
    assert "html" not in _plan(df)[_plan(df).index("ReadSchema"):].split("\n")[0]


def test_flagship_reads_page_bodies_only_to_parse_them(spark, data_root):
    import re
    df = Q.crawl_to_master(spark, os.path.join(data_root, "sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", _plan(df))
    assert schemas
    assert not [s for s in schemas if "html:" in s]


def test_site_pages_are_picked_before_parsing(spark, data_root):
    plan = _plan(Q.site_pages_extract(spark, os.path.join(data_root, "sf0.01")))
    below = plan[plan.index("MapInArrow"):]
    assert "StartsWith(request_url" in below


def test_only_the_about_join_reads_paragraphs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert "p_nodes" not in _plan(Q.join_sites(spark, base))
    assert "p_nodes" not in _plan(Q.resolve_contacts(spark, base))
    moved = [line for line in _plan(Q.join_about(spark, base)).splitlines() if "ReadSchema" in line and "p_nodes" in line]
    assert len(moved) == 1
