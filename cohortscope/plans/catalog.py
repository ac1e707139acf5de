"""Name -> job function, for the command line and for tests.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults.
"""

from __future__ import annotations

from cohortscope.plans import activity, audience, basics, cohorts, groups, insights, membership, people, profiles, staff, targeting, text
from cohortscope.streaming import jobs as streams
from cohortscope.streaming import push_matches

JOBS = {
    "cohort_profile": cohorts.cohort_profile,
    "cohort_profile_all_keys": cohorts.cohort_profile_all_keys,
    "cohort_crosstab": cohorts.cohort_crosstab,
    "cohort_profile_cached": cohorts.cohort_profile_cached,
    "cohort_members": cohorts.cohort_members,
    "user_group_sets": cohorts.user_group_sets,
    "user_group_sets_profile": cohorts.user_group_sets_profile,
    "cohort_profile_share": cohorts.cohort_profile_share,
    "cohort_sex_pivot": cohorts.cohort_sex_pivot,
    "cohort_age_quantiles_approx": cohorts.cohort_age_quantiles_approx,
    "age_band_flag": cohorts.age_band_flag,
    "group_creator_report": staff.group_creator_report,
    "campaign_creator_report": staff.campaign_creator_report,
    "group_creator_daily_snapshot": staff.group_creator_daily_snapshot,
    "operator_daily_activity": staff.operator_daily_activity,
    "operator_rank_by_department": staff.operator_rank_by_department,
    "department_activity_rollup": staff.department_activity_rollup,
    "staff_role_counts": staff.staff_role_counts,
    "role_holders_by_department": staff.role_holders_by_department,
    "operator_name_variants": staff.operator_name_variants,
    "inactive_operators": staff.inactive_operators,
    "orphan_operator_activity": staff.orphan_operator_activity,
    "staff_activity_combined": staff.staff_activity_combined,
    "group_size_with_creator": staff.group_size_with_creator,
    "contact_export": staff.contact_export,
    "parquet_name_export": staff.parquet_name_export,
    "daily_membership_load": membership.daily_membership_load,
    "group_daily_size": membership.group_daily_size,
    "group_daily_size_approx": membership.group_daily_size_approx,
    "membership_changes": membership.membership_changes,
    "group_member_flows": membership.group_member_flows,
    "membership_history": membership.membership_history,
    "membership_quality_report": membership.membership_quality_report,
    "profile_upsert": profiles.profile_upsert,
    "profile_clean": profiles.profile_clean,
    "profile_validation_quarantine": profiles.profile_validation_quarantine,
    "phone_log_user_match": activity.phone_log_user_match,
    "phone_activity_daily": activity.phone_activity_daily,
    "phone_distinct_approx": activity.phone_distinct_approx,
    "phone_sessions": activity.phone_sessions,
    "heavy_phones_topk": activity.heavy_phones_topk,
    "group_daily_active_members": activity.group_daily_active_members,
    "campaign_latest_status": activity.campaign_latest_status,
    "campaign_reach": activity.campaign_reach,
    "campaign_daily_by_department": activity.campaign_daily_by_department,
    "campaign_push_response": activity.campaign_push_response,
    "campaign_target_overlap": targeting.campaign_target_overlap,
    "campaign_audience_export": targeting.campaign_audience_export,
    "campaign_pay_attribution": targeting.campaign_pay_attribution,
    "user_campaign_load": targeting.user_campaign_load,
    "campaign_stage_times": targeting.campaign_stage_times,
    "group_member_retention": targeting.group_member_retention,
    "staff_assignment_history": targeting.staff_assignment_history,
    "department_groups_at_creation": targeting.department_groups_at_creation,
    "word_count": text.word_count,
    "word_frequency_normalized": text.word_frequency_normalized,
    "top_words": text.top_words,
    "top_words_approx": text.top_words_approx,
    "line_stats_by_file": text.line_stats_by_file,
    "text_export_roundtrip": text.text_export_roundtrip,
    "scale_filter_sum": text.scale_filter_sum,
    "people_json_flatten": people.people_json_flatten,
    "people_json_schema": people.people_json_schema,
    "people_json_quarantine": people.people_json_quarantine,
    "people_by_city": people.people_by_city,
    "json_name_search": people.json_name_search,
    "membership_stream_ingest": streams.membership_stream_ingest,
    "group_size_stream": streams.group_size_stream,
    "phone_log_stream_counts": streams.phone_log_stream_counts,
    "campaign_status_stream": streams.campaign_status_stream,
    "campaign_hourly_stream": streams.campaign_hourly_stream,
    "word_count_stream": streams.word_count_stream,
    "cohort_overlap": groups.cohort_overlap,
    "cohort_overlap_approx": groups.cohort_overlap_approx,
    "group_pair_rules": groups.group_pair_rules,
    "frequent_group_sets": groups.frequent_group_sets,
    "group_similarity_components": groups.group_similarity_components,
    "cohort_profile_daily_backfill": groups.cohort_profile_daily_backfill,
    "user_segments_kmeans": audience.user_segments_kmeans,
    "lookalike_users": audience.lookalike_users,
    "push_open_scores": audience.push_open_scores,
    "missing_sex_fill": audience.missing_sex_fill,
    "scan_table": basics.scan_table,
    "scan_parquet": basics.scan_parquet,
    "append_table": basics.append_twice,
    "replace_table": basics.replace_twice,
    "write_json": basics.json_roundtrip,
    "write_parquet": basics.parquet_roundtrip,
    "sql_over_view": basics.sql_over_view,
    "cached_reuse": basics.cached_reuse,
    "project": basics.project,
    "filter_equal": basics.filter_equal,
    "filter_greater": basics.filter_greater,
    "filter_since": basics.filter_since,
    "filter_in": basics.filter_in,
    "filter_range": basics.filter_range,
    "filter_prefix": basics.filter_prefix,
    "filter_contains": basics.filter_contains,
    "cohort_slices": basics.cohort_slices,
    "join_on_keys": basics.join_on_keys,
    "join_using": basics.join_using,
    "join_dimensions": basics.join_dimensions,
    "join_back": basics.join_back,
    "count_rows": basics.count_rows,
    "sum_values": basics.sum_values,
    "count_by_key": basics.count_by_key,
    "count_by_keys": basics.count_by_keys,
    "order_by_count": basics.order_by_count,
    "limit_rows": basics.limit_rows,
    "scale_values": basics.scale_values,
    "label_values": basics.label_values,
    "split_words": basics.split_words,
    "row_to_map": basics.row_to_map,
    "join_group_sets": cohorts.user_group_sets_profile,
    "collect_group_sets": cohorts.user_group_sets,
    "parse_nested_json": people.people_json_flatten,
    "campaign_creator_daily_snapshot": staff.campaign_creator_daily_snapshot,
    "operator_group_reach": staff.operator_group_reach,
    "cohort_profile_change": cohorts.cohort_profile_change,
    "from_values": basics.requested_key_rows,
    "action_funnel": insights.action_funnel,
    "action_sequences": insights.action_sequences,
    "campaign_test_split": insights.campaign_test_split,
    "user_data_erasure": insights.user_data_erasure,
    "audience_max_reach": insights.audience_max_reach,
    "line_search": insights.line_search,
    "campaign_uplift": insights.campaign_uplift,
    "membership_survival": insights.membership_survival,
    "profile_at_membership": insights.profile_at_membership,
    "group_size_anomalies": insights.group_size_anomalies,
    "group_recommendations": insights.group_recommendations,
    "push_open_live_match": push_matches.push_open_live_match,
}
