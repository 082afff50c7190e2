"""Oracle SQL per job name: DuckDB statements over the input tables.

Jobs whose results are approximate, sampled, learned or dated by the clock
have no entry; their tests check error bounds or properties instead.
"""

from __future__ import annotations

from ..operators import features_sql as fs
from ..operators import lines_sql as ls
from ..operators import reports_sql as rs

ORACLE_SQL = {
    "ingest_invoice_exports": ls.INGEST_INVOICE_EXPORTS_SQL,
    "clean_invoice_lines": fs.CLEAN_INVOICE_LINES_SQL,
    "cleaning_audit": fs.CLEANING_AUDIT_SQL,
    "line_quality_report": ls.LINE_QUALITY_REPORT_SQL,
    "redelivery_report": ls.REDELIVERY_REPORT_SQL,
    "late_arrival_report": ls.LATE_ARRIVAL_REPORT_SQL,
    "multi_country_customers": ls.MULTI_COUNTRY_CUSTOMERS_SQL,
    "customer_base_features": fs.CUSTOMER_BASE_FEATURES_SQL,
    "customer_features": fs.CUSTOMER_FEATURES_SQL,
    "segment_profile": rs.SEGMENT_PROFILE_SQL,
    "retention_playbook": ls.RETENTION_PLAYBOOK_SQL,
    "executive_summary": ls.EXECUTIVE_SUMMARY_SQL,
    "full_refresh": ls.FULL_REFRESH_SQL,
    "profile_from_stored_features": rs.SEGMENT_PROFILE_SQL,
    "playbook_from_stored_profile": ls.RETENTION_PLAYBOOK_SQL,
    "rfm_sql_view": rs.RFM_SQL_VIEW_SQL,
    "loyalty_classes": rs.LOYALTY_CLASSES_SQL,
    "loyal_quintiles": rs.LOYAL_QUINTILES_SQL,
    "value_tier_drivers": rs.VALUE_TIER_DRIVERS_SQL,
    "churn_warnings": rs.CHURN_WARNINGS_SQL,
    "country_demand": rs.COUNTRY_DEMAND_SQL,
    "country_opportunity": rs.COUNTRY_OPPORTUNITY_SQL,
    "country_segment_mix": rs.COUNTRY_SEGMENT_MIX_SQL,
    "promo_sunset_candidates": rs.PROMO_SUNSET_CANDIDATES_SQL,
    "promo_rollout_phases": rs.PROMO_ROLLOUT_PHASES_SQL,
    "ideal_customer_profile": rs.IDEAL_CUSTOMER_PROFILE_SQL,
    "segment_priorities": rs.SEGMENT_PRIORITIES_SQL,
    "kpi_dashboard": rs.KPI_DASHBOARD_SQL,
    "promo_season_variant": rs.PROMO_SEASON_VARIANT_SQL,
    "segment_migration": rs.SEGMENT_MIGRATION_SQL,
    "champion_list": rs.CHAMPION_LIST_SQL,
    "winback_list": rs.WINBACK_LIST_SQL,
    "lost_sunset_list": rs.LOST_SUNSET_LIST_SQL,
    "campaign_audiences": rs.CAMPAIGN_AUDIENCES_SQL,
    "rfm_as_of": ls.RFM_AS_OF_SQL,
    "ntile_segments": ls.NTILE_SEGMENTS_SQL,
    "pareto_table": rs.PARETO_TABLE_SQL,
    "feature_summary": rs.FEATURE_SUMMARY_SQL,
    "tier_counts": rs.TIER_COUNTS_SQL,
    "segment_distribution": rs.SEGMENT_DISTRIBUTION_SQL,
    "headline_kpis": rs.HEADLINE_KPIS_SQL,
    "revenue_by_segment": rs.REVENUE_BY_SEGMENT_SQL,
    "recency_revenue_points": rs.RECENCY_REVENUE_POINTS_SQL,
    "dependency_histogram": rs.DEPENDENCY_HISTOGRAM_SQL,
    "frequency_histogram": rs.FREQUENCY_HISTOGRAM_SQL,
    "segment_mean_scores": rs.SEGMENT_MEAN_SCORES_SQL,
    "pareto_curve": rs.PARETO_CURVE_SQL,
    "pareto_threshold": rs.PARETO_THRESHOLD_SQL,
    "score_heatmap": rs.SCORE_HEATMAP_SQL,
    "rfm_score_cube": rs.RFM_SCORE_CUBE_SQL,
    "revenue_box_stats": rs.REVENUE_BOX_STATS_SQL,
    "loyalty_revenue_points": rs.LOYALTY_REVENUE_POINTS_SQL,
    "loyalty_behaviour_points": rs.LOYALTY_BEHAVIOUR_POINTS_SQL,
    "segment_campaigns": ls.SEGMENT_CAMPAIGNS_SQL,
    "segment_positioning": ls.SEGMENT_POSITIONING_SQL,
    "promo_exposure": ls.PROMO_EXPOSURE_SQL,
    "priority_matrix": ls.PRIORITY_MATRIX_SQL,
    "sunset_impact": ls.SUNSET_IMPACT_SQL,
    "cohort_retention": ls.COHORT_RETENTION_SQL,
    "cohort_retention_rates": ls.COHORT_RETENTION_RATES_SQL,
    "cohort_revenue_retention": ls.COHORT_REVENUE_RETENTION_SQL,
    "contact_calendar": ls.CONTACT_CALENDAR_SQL,
    "monthly_rfm_snapshots": ls.MONTHLY_RFM_SNAPSHOTS_SQL,
    "customer_base_upsert": ls.CUSTOMER_TOTALS_SQL,
    "streaming_customer_rfm": ls.CUSTOMER_TOTALS_SQL,
    "streaming_clean_lines": ls.STREAMING_CLEAN_LINES_SQL,
    "streaming_hourly_sales": ls.STREAMING_HOURLY_SALES_SQL,
    "streaming_cohort_activity": ls.STREAMING_COHORT_ACTIVITY_SQL,
}
