"""Queries with reference SQL, as (function, DuckDB SQL) pairs, for the differential tests."""

from tillroll.operators import cleaning, engagement, kpis, marketing, monetization, offers, orders, sessions
from tillroll.plans import jobs
from tillroll.streaming import streams

PURE = {
    "campaign_cac": (marketing.campaign_cac, marketing.CAMPAIGN_CAC_SQL),
    "campaign_ltv": (marketing.campaign_ltv, marketing.CAMPAIGN_LTV_SQL),
    "campaign_romi": (marketing.campaign_romi, marketing.CAMPAIGN_ROMI_SQL),
    "campaign_conversion": (marketing.campaign_conversion, marketing.CAMPAIGN_CONVERSION_SQL),
    "campaign_scorecard": (marketing.campaign_scorecard, marketing.CAMPAIGN_SCORECARD_SQL),
    "campaign_romi_horizons": (marketing.campaign_romi_horizons, marketing.CAMPAIGN_ROMI_HORIZONS_SQL),
    "campaign_category_margin": (marketing.campaign_category_margin, marketing.CAMPAIGN_CATEGORY_MARGIN_SQL),
    "campaign_weekly_ltv_curve": (marketing.campaign_weekly_ltv_curve, marketing.CAMPAIGN_WEEKLY_LTV_CURVE_SQL),
    "days_between_purchases": (monetization.days_between_purchases, monetization.DAYS_BETWEEN_PURCHASES_SQL),
    "session_conversion_by_device": (
        monetization.session_conversion_by_device, monetization.SESSION_CONVERSION_BY_DEVICE_SQL),
    "campaign_acquisitions": (marketing.campaign_acquisitions, marketing.CAMPAIGN_ACQUISITIONS_SQL),
    "signup_window_value": (marketing.signup_window_value, marketing.SIGNUP_WINDOW_VALUE_SQL),
    "campaign_gross_profit": (marketing.campaign_gross_profit, marketing.CAMPAIGN_GROSS_PROFIT_SQL),
    "campaign_signup_cohorts": (marketing.campaign_signup_cohorts, marketing.CAMPAIGN_SIGNUP_COHORTS_SQL),
    "campaign_revenue_attribution": (
        marketing.campaign_revenue_attribution, marketing.CAMPAIGN_REVENUE_ATTRIBUTION_SQL),
    "days_to_first_purchase": (marketing.days_to_first_purchase, marketing.DAYS_TO_FIRST_PURCHASE_SQL),
    "sticky_factor": (engagement.sticky_factor, engagement.STICKY_FACTOR_SQL),
    "stickiness_bands": (engagement.stickiness_bands, engagement.STICKINESS_BANDS_SQL),
    "device_engagement": (engagement.device_engagement, engagement.DEVICE_ENGAGEMENT_SQL),
    "multi_device_share": (engagement.multi_device_share, engagement.MULTI_DEVICE_SHARE_SQL),
    "daily_active_users": (engagement.daily_active_users, engagement.DAILY_ACTIVE_USERS_SQL),
    "monthly_active_users": (engagement.monthly_active_users, engagement.MONTHLY_ACTIVE_USERS_SQL),
    "device_usage": (engagement.device_usage, engagement.DEVICE_USAGE_SQL),
    "primary_device": (engagement.primary_device, engagement.PRIMARY_DEVICE_SQL),
    "user_engagement": (engagement.user_engagement, engagement.USER_ENGAGEMENT_SQL),
    "monthly_device_trend": (engagement.monthly_device_trend, engagement.MONTHLY_DEVICE_TREND_SQL),
    "rolling_active_users": (engagement.rolling_active_users, engagement.ROLLING_ACTIVE_USERS_SQL),
    "monthly_arpu": (monetization.monthly_arpu, monetization.MONTHLY_ARPU_SQL),
    "category_metrics": (monetization.category_metrics, monetization.CATEGORY_METRICS_SQL),
    "device_monetization": (monetization.device_monetization, monetization.DEVICE_MONETIZATION_SQL),
    "repeat_purchase_rate": (monetization.repeat_purchase_rate, monetization.REPEAT_PURCHASE_RATE_SQL),
    "repeat_rate_by_first_month": (
        monetization.repeat_rate_by_first_month, monetization.REPEAT_RATE_BY_FIRST_MONTH_SQL),
    "category_cohort_retention": (
        monetization.category_cohort_retention, monetization.CATEGORY_COHORT_RETENTION_SQL),
    "basket_size_mix": (monetization.basket_size_mix, monetization.BASKET_SIZE_MIX_SQL),
    "purchase_time_patterns": (monetization.purchase_time_patterns, monetization.PURCHASE_TIME_PATTERNS_SQL),
    "weekday_hour_heatmap": (monetization.weekday_hour_heatmap, monetization.WEEKDAY_HOUR_HEATMAP_SQL),
    "aov_by_month": (monetization.aov_by_month, monetization.AOV_BY_MONTH_SQL),
    "category_monthly_sales": (monetization.category_monthly_sales, monetization.CATEGORY_MONTHLY_SALES_SQL),
    "category_pair_affinity": (monetization.category_pair_affinity, monetization.CATEGORY_PAIR_AFFINITY_SQL),
    "top_products_by_category": (
        monetization.top_products_by_category, monetization.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "new_vs_returning_revenue": (
        monetization.new_vs_returning_revenue, monetization.NEW_VS_RETURNING_REVENUE_SQL),
    "completed_orders": (orders.completed_orders, orders.COMPLETED_ORDERS_SQL),
    "completed_order_lines": (orders.completed_order_lines, orders.COMPLETED_ORDER_LINES_SQL),
    "order_totals": (orders.order_totals, orders.ORDER_TOTALS_SQL),
    "monthly_revenue": (orders.monthly_revenue, orders.MONTHLY_REVENUE_SQL),
    "user_order_summary": (orders.user_order_summary, orders.USER_ORDER_SUMMARY_SQL),
    "first_repeat_purchase": (orders.first_repeat_purchase, orders.FIRST_REPEAT_PURCHASE_SQL),
    "daily_kpis": (kpis.daily_kpis, kpis.DAILY_KPIS_SQL),
    "order_status_mix": (orders.order_status_mix, orders.ORDER_STATUS_MIX_SQL),
    "campaign_payback_days": (marketing.campaign_payback_days, marketing.CAMPAIGN_PAYBACK_DAYS_SQL),
}

WRITING = {
    "second_purchase_offers": (jobs.second_purchase_offers, offers.SECOND_PURCHASE_OFFERS_SQL),
    "clean_model_refresh": (jobs.clean_model_refresh, cleaning.CLEAN_MODEL_REFRESH_SQL),
    "load_shop_model": (jobs.load_shop_model, jobs.LOAD_SHOP_MODEL_SQL),
    "data_quality_report": (jobs.data_quality_report, jobs.DATA_QUALITY_REPORT_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, jobs.QUARANTINE_BAD_ROWS_SQL),
    "session_dedup_merge": (jobs.session_dedup_merge, sessions.SESSION_DEDUP_MERGE_SQL),
    "stream_session_dedup": (streams.stream_session_dedup, streams.STREAM_SESSION_DEDUP_SQL),
    "stream_daily_active_users": (streams.stream_daily_active_users, streams.STREAM_DAILY_ACTIVE_USERS_SQL),
    "stream_monthly_revenue": (streams.stream_monthly_revenue, streams.STREAM_MONTHLY_REVENUE_SQL),
    "stream_purchase_time_patterns": (
        streams.stream_purchase_time_patterns, streams.STREAM_PURCHASE_TIME_PATTERNS_SQL),
    "stream_device_minutes": (streams.stream_device_minutes, streams.STREAM_DEVICE_MINUTES_SQL),
    "stream_campaign_signups": (streams.stream_campaign_signups, streams.STREAM_CAMPAIGN_SIGNUPS_SQL),
}
