"""Names and declared schemas of the input tables."""

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
AD_CLICKS = "ads_log"
AD_IMPRESSIONS = "ad_impression_log"
BANNED_USERS = "banned_users"
TASKS = "task_conditions"

_TOPIC_RECORD_SCHEMA = (
    "log_offset bigint, shard bigint, arrival_time timestamp, line string"
)

# Columns and their order match the exports from the shop's upstream systems.
SCHEMAS = {
    ACTIONS: """
        date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string,
        click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string,
        pay_category_ids string, pay_product_ids string, city_id bigint
    """,
    USERS: "user_id bigint, username string, name string, age int, professional string, gender string",
    PRODUCTS: "product_id bigint, product_name string, extend_info string",
    CITIES: "city_id bigint, city_name string, area string",
    AD_CLICKS: _TOPIC_RECORD_SCHEMA,
    AD_IMPRESSIONS: _TOPIC_RECORD_SCHEMA,
    BANNED_USERS: "user_id bigint",
    TASKS: """
        task_id bigint, start_date string, end_date string, start_age string, end_age string, professionals string,
        city string, gender string, keywords string, category_ids string, target_page_flow string
    """,
}
