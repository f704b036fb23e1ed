"""Plan shapes: no Python in the hot path, no nested-loop or Cartesian joins, filters at the scan."""

from __future__ import annotations

import pytest

from campaign_lens.plans import audience, campaigns, engagement, placements, quality

JOBS = [
    audience.cascade_waterfall_job, audience.cascade_trend_job, audience.exclusion_overlap_job, audience.segment_migration_job,
    campaigns.active_campaigns_job, campaigns.campaign_overlap_members_job, campaigns.late_contacts_job,
    engagement.engagement_funnel_job, engagement.contact_frequency_caps_job, engagement.member_360_job,
    engagement.contacts_to_excluded_members_job, placements.attribute_placements_job, placements.first_touch_attribution_job,
    placements.rank_executives_job, quality.check_primary_key_job, quality.member_id_crosswalk_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_nested_loops(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_period_filter_reaches_scan(spark, small_dir):
    text = plan_text(audience.member_snapshot_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Periodo), EqualTo(Periodo,202406), IsNotNull(Afiliado_Rut)]" in text


def test_scan_prunes_columns(spark, small_dir):
    text = plan_text(placements.placement_terms_job(spark, small_dir))
    assert "eco_nom_rut" not in text.split("ReadSchema:")[1].split("\n")[0]
