"""Job registry. Each job takes a SparkSession, a source and optional parameters, and returns a DataFrame."""

from shoptrail.models.forecast import category_click_forecast
from shoptrail.models.fraud import ad_fraud_scores
from shoptrail.models.predictions import (
    ad_click_model,
    session_order_model,
    user_return_model,
)
from shoptrail.models.recommendations import product_recommendations, related_products
from shoptrail.models.search_routing import search_category_model
from shoptrail.models.segments import user_segments
from shoptrail.plans.ads.abuse import (
    ad_area_hoppers,
    ad_rapid_clickers,
    click_fraud_rings,
)
from shoptrail.plans.ads.bans import (
    ban_audit,
    blacklist_restated_totals,
    blacklist_threshold_sweep,
)
from shoptrail.plans.ads.feed import (
    ad_click_publish,
    ad_click_trend_history,
    ad_feed_health,
    serving_store_rebuild,
)
from shoptrail.plans.ads.performance import (
    ad_click_through_rate,
    ad_exposure_lift,
    ad_order_attribution,
    approx_ad_audience_overlap,
)
from shoptrail.plans.categories.baskets import frequent_category_sets
from shoptrail.plans.categories.demographics import demographic_top_categories
from shoptrail.plans.categories.export import category_ranking_export
from shoptrail.plans.categories.popularity import (
    category_funnel,
    daily_top_categories,
    top_categories,
    top_category_sessions,
)
from shoptrail.plans.pages.conversion import page_conversion, page_flow_funnel
from shoptrail.plans.pages.dwell import approx_dwell_quantiles, page_dwell_time
from shoptrail.plans.pages.routes import (
    frequent_page_sequences,
    page_click_depth,
    page_order_probability,
    page_transitions,
    top_page_paths,
)
from shoptrail.plans.pages.traffic import approx_page_visitors, page_traffic
from shoptrail.plans.products.browsing import product_click_rank, product_communities
from shoptrail.plans.products.payments import order_payment_reconciliation
from shoptrail.plans.products.regions import (
    area_product_city_shares,
    area_seller_subtotals,
    area_top_products,
)
from shoptrail.plans.products.sales import (
    product_funnel,
    products_ordered_together,
    trending_products,
)
from shoptrail.plans.sessions.purchases import purchase_funnel
from shoptrail.plans.sessions.searches import (
    approx_hot_keywords,
    search_keyword_performance,
    search_suggestions,
)
from shoptrail.plans.sessions.summary import (
    daily_action_counts,
    sample_sessions,
    session_duration_distribution,
    session_step_distribution,
    session_summary,
    split_idle_sessions,
)
from shoptrail.plans.tasks.reports import (
    filter_sessions,
    task_page_conversion,
    task_session_report,
    task_session_shares,
    task_top_categories,
    task_top_sessions,
)
from shoptrail.plans.users.accounts import scripted_account_pairs, user_activity_profile
from shoptrail.plans.users.activity import rolling_active_users, weekly_retention
from shoptrail.plans.warehouse.catalog import warehouse_load
from shoptrail.plans.warehouse.layout import compact_actions, normalize_actions
from shoptrail.plans.warehouse.merges import category_daily_merge, session_table_merge
from shoptrail.plans.warehouse.offline_reports import offline_report_run
from shoptrail.plans.warehouse.quality import action_quality_report
from shoptrail.streaming.blacklist import (
    ad_blacklist,
    ad_traffic_monitor,
    gate_ad_clicks,
    shared_blacklist_gate,
)
from shoptrail.streaming.bursts import ad_click_runs, ad_hourly_spikes
from shoptrail.streaming.ingest import ad_click_dedup, parse_ad_clicks
from shoptrail.streaming.matching import ad_impression_match, unpaid_order_alerts
from shoptrail.streaming.rankings import area_top_ads, live_top_products
from shoptrail.streaming.totals import (
    ad_click_totals,
    ad_day_close,
    ad_live_reach,
    area_ad_totals,
    user_ad_counts,
)
from shoptrail.streaming.windows import (
    ad_click_trend,
    ad_sliding_minute,
    city_ad_traffic,
)

JOBS = (
    # Categories
    frequent_category_sets,
    demographic_top_categories,
    top_categories,
    top_category_sessions,
    daily_top_categories,
    category_funnel,
    category_ranking_export,
    # Pages
    page_conversion,
    page_flow_funnel,
    page_dwell_time,
    approx_dwell_quantiles,
    page_transitions,
    top_page_paths,
    frequent_page_sequences,
    page_click_depth,
    page_order_probability,
    page_traffic,
    approx_page_visitors,
    # Sessions
    purchase_funnel,
    search_keyword_performance,
    search_suggestions,
    approx_hot_keywords,
    session_summary,
    session_step_distribution,
    session_duration_distribution,
    sample_sessions,
    split_idle_sessions,
    daily_action_counts,
    # Analysis tasks
    filter_sessions,
    task_top_categories,
    task_page_conversion,
    task_session_shares,
    task_top_sessions,
    task_session_report,
    # Products
    product_click_rank,
    product_communities,
    area_top_products,
    area_product_city_shares,
    area_seller_subtotals,
    product_funnel,
    trending_products,
    products_ordered_together,
    order_payment_reconciliation,
    # Users
    user_activity_profile,
    scripted_account_pairs,
    rolling_active_users,
    weekly_retention,
    # Warehouse
    warehouse_load,
    offline_report_run,
    normalize_actions,
    compact_actions,
    session_table_merge,
    category_daily_merge,
    action_quality_report,
    # Ad reports
    ad_rapid_clickers,
    ad_area_hoppers,
    click_fraud_rings,
    ban_audit,
    blacklist_restated_totals,
    blacklist_threshold_sweep,
    ad_feed_health,
    ad_click_trend_history,
    ad_click_publish,
    serving_store_rebuild,
    ad_click_through_rate,
    ad_order_attribution,
    ad_exposure_lift,
    approx_ad_audience_overlap,
    # Streaming
    ad_blacklist,
    gate_ad_clicks,
    shared_blacklist_gate,
    ad_traffic_monitor,
    ad_click_runs,
    ad_hourly_spikes,
    parse_ad_clicks,
    ad_click_dedup,
    ad_impression_match,
    unpaid_order_alerts,
    area_top_ads,
    live_top_products,
    ad_click_totals,
    area_ad_totals,
    user_ad_counts,
    ad_day_close,
    ad_live_reach,
    ad_click_trend,
    city_ad_traffic,
    ad_sliding_minute,
    # Models
    category_click_forecast,
    ad_fraud_scores,
    session_order_model,
    user_return_model,
    ad_click_model,
    related_products,
    product_recommendations,
    user_segments,
    search_category_model,
)
