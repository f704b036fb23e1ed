"""Reference SQL of the reports whose result SQL can state, for checking them in DuckDB.

Each statement runs over the extract tables registered as views under their
own names. The texts live beside their jobs; this module only collects them.
"""

from campaign_lens.plans import audience as _a
from campaign_lens.plans import campaigns as _c
from campaign_lens.plans import engagement as _e
from campaign_lens.plans import placements as _p
from campaign_lens.plans import quality as _q
from campaign_lens.plans import workflows as _w

ORACLE_SQL: dict[str, str] = {
    "member_snapshot": _a.MEMBER_SNAPSHOT_SQL,
    "exclude_deceased": _a.EXCLUDE_DECEASED_SQL,
    "exclude_on_leave": _a.EXCLUDE_ON_LEAVE_SQL,
    "exclude_blacklisted": _a.EXCLUDE_BLACKLISTED_SQL,
    "exclude_leaving_employers": _a.EXCLUDE_LEAVING_EMPLOYERS_SQL,
    "apply_cascade": _a.APPLY_CASCADE_SQL,
    "cascade_waterfall": _a.CASCADE_WATERFALL_SQL,
    "segment_profile": _a.SEGMENT_PROFILE_SQL,
    "segment_migration": _a.SEGMENT_MIGRATION_SQL,
    "exclusion_overlap": _a.EXCLUSION_OVERLAP_SQL,
    "member_presence_spells": _a.MEMBER_PRESENCE_SPELLS_SQL,
    "deceased_still_active": _a.DECEASED_STILL_ACTIVE_SQL,
    "employer_exposure": _a.EMPLOYER_EXPOSURE_SQL,
    "merge_contacts": _e.MERGE_CONTACTS_SQL,
    "engagement_funnel": _e.ENGAGEMENT_FUNNEL_SQL,
    "collapse_mail_log": _e.COLLAPSE_MAIL_LOG_SQL,
    "mail_roster_metrics": _e.MAIL_ROSTER_METRICS_SQL,
    "extend_blacklist": _e.EXTEND_BLACKLIST_SQL,
    "consolidate_blacklist": _e.CONSOLIDATE_BLACKLIST_SQL,
    "mail_action_daily": _e.MAIL_ACTION_DAILY_SQL,
    "contact_history": _e.CONTACT_HISTORY_SQL,
    "channel_weekly_funnel": _e.CHANNEL_WEEKLY_FUNNEL_SQL,
    "contact_frequency_caps": _e.CONTACT_FREQUENCY_CAPS_SQL,
    "contact_after_unsubscribe": _e.CONTACT_AFTER_UNSUBSCRIBE_SQL,
    "segment_engagement": _e.SEGMENT_ENGAGEMENT_SQL,
    "contacts_to_excluded_members": _e.CONTACTS_TO_EXCLUDED_MEMBERS_SQL,
    "member_360": _e.MEMBER_360_SQL,
    "attribute_placements": _p.ATTRIBUTE_PLACEMENTS_SQL,
    "measure_campaigns": _p.MEASURE_CAMPAIGNS_SQL,
    "placement_terms": _p.PLACEMENT_TERMS_SQL,
    "disbursement_lag": _p.DISBURSEMENT_LAG_SQL,
    "rank_executives": _p.RANK_EXECUTIVES_SQL,
    "first_touch_attribution": _p.FIRST_TOUCH_ATTRIBUTION_SQL,
    "office_monthly_placements": _p.OFFICE_MONTHLY_PLACEMENTS_SQL,
    "preapproval_conversion": _p.PREAPPROVAL_CONVERSION_SQL,
    "reconcile_executives": _p.RECONCILE_EXECUTIVES_SQL,
    "consolidate_placements": _p.CONSOLIDATE_PLACEMENTS_SQL,
    "loan_response_curve": _p.LOAN_RESPONSE_CURVE_SQL,
    "disbursement_survival": _p.DISBURSEMENT_SURVIVAL_SQL,
    "campaign_loan_income": _p.CAMPAIGN_LOAN_INCOME_SQL,
    "resolve_appended_check_digits": _q.RESOLVE_APPENDED_CHECK_DIGITS_SQL,
    "plan_monthly_rosters": _w.PLAN_MONTHLY_ROSTERS_SQL,
    "mail_updates_to_contacts": _e.MAIL_UPDATES_TO_CONTACTS_SQL,
    "reconcile_campaign_channels": _c.RECONCILE_CAMPAIGN_CHANNELS_SQL,
    "campaign_channels": _c.CAMPAIGN_CHANNELS_SQL,
    "active_campaigns": _c.ACTIVE_CAMPAIGNS_SQL,
    "campaign_rollup": _c.CAMPAIGN_ROLLUP_SQL,
    "roster_coverage": _c.ROSTER_COVERAGE_SQL,
    "active_campaigns_per_day": _c.ACTIVE_CAMPAIGNS_PER_DAY_SQL,
    "late_contacts": _c.LATE_CONTACTS_SQL,
    "campaign_overlap_members": _c.CAMPAIGN_OVERLAP_MEMBERS_SQL,
    "typed_scan": _q.TYPED_SCAN_SQL,
    "pad_fixed_char": _q.PAD_FIXED_CHAR_SQL,
    "normalize_ids": _q.NORMALIZE_IDS_SQL,
    "audit_check_digits": _q.AUDIT_CHECK_DIGITS_SQL,
    "decode_int_dates": _q.DECODE_INT_DATES_SQL,
    "find_orphans": _q.FIND_ORPHANS_SQL,
    "check_not_null": _q.CHECK_NOT_NULL_SQL,
    "check_primary_key": _q.CHECK_PRIMARY_KEY_SQL,
    "check_lengths": _q.CHECK_LENGTHS_SQL,
    "id_key_collisions": _q.ID_KEY_COLLISIONS_SQL,
    "member_id_crosswalk": _q.MEMBER_ID_CROSSWALK_SQL,
}
