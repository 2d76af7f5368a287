"""Product metrics by area. Actions are mapped to areas by joining on `city_id`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from shoptrail.functions.actions import filter_valid_dates, get_product_clicks
from shoptrail.operators.ranking import top_per_group
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sinks.results import Destination, ResultStore
from shoptrail.sources.schemas import CITIES, PRODUCTS
from shoptrail.sources.tables import read_actions, read_table

AREA_TOP_PRODUCTS = TableSpec(
    "area_top_products",
    "task_id string, date date, area string, product_id bigint, product_name string, extend_info string,"
    " click_count bigint, rank bigint",
    ("task_id", "date", "area", "product_id"),
)


def _join_clicks_to_areas(actions: DataFrame, cities: DataFrame) -> DataFrame:
    return get_product_clicks(actions).join(
        cities.filter("area IS NOT NULL"), "city_id"
    )


def rank_area_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Rank the most clicked products per day and area. Products missing from the catalog are kept with a null name."""
    clicks = _join_clicks_to_areas(filter_valid_dates(actions), cities)
    counts = clicks.groupBy("date", "area", "product_id").agg(
        expr("count(*) AS click_count")
    )
    top_products = top_per_group(
        counts, ["date", "area"], [desc("click_count"), "product_id"], limit
    )
    enriched = top_products.join(products, "product_id", "left")
    return enriched.select(
        "date",
        "area",
        "product_id",
        "product_name",
        "extend_info",
        "click_count",
        "rank",
    )


def area_top_products(
    spark: SparkSession,
    source: str,
    limit: int = 3,
    destination: Destination = Destination(),
) -> DataFrame:
    """Write the most clicked products per day and area, with name and seller type, to the area_top_products table."""
    cities = read_table(spark, source, CITIES)
    products = read_table(spark, source, PRODUCTS)
    ranking = rank_area_products(read_actions(spark, source), cities, products, limit)
    return ResultStore(spark, destination).save_run(
        AREA_TOP_PRODUCTS, ranking, (source, limit)
    )


def area_product_city_shares(
    spark: SparkSession, source: str, limit: int = 3
) -> DataFrame:
    """Return each area's most clicked products with their top two cities' shares and the remaining click count."""
    clicks = _join_clicks_to_areas(
        read_actions(spark, source), read_table(spark, source, CITIES)
    )
    city_rank = row_number().over(
        Window.partitionBy("area", "product_id").orderBy(desc("count"), "city_id")
    )
    shares = (
        clicks.groupBy("area", "product_id", "city_id")
        .count()
        .withColumn("place", city_rank)
        .groupBy("area", "product_id")
        .agg(
            expr("sum(count) AS click_count"),
            expr("max(if(place = 1, city_id, NULL)) AS first_city_id"),
            expr("max(if(place = 1, count, NULL)) / sum(count) AS first_share"),
            expr("max(if(place = 2, city_id, NULL)) AS second_city_id"),
            expr("max(if(place = 2, count, NULL)) / sum(count) AS second_share"),
            expr("sum(if(place > 2, count, 0)) AS other_clicks"),
        )
    )
    top_products = top_per_group(
        shares, ["area"], [desc("click_count"), "product_id"], limit
    )
    enriched = top_products.join(
        read_table(spark, source, PRODUCTS), "product_id", "left"
    )
    city_cols = [
        "first_city_id",
        "first_share",
        "second_city_id",
        "second_share",
        "other_clicks",
    ]
    return enriched.select(
        "area", "product_id", "product_name", "click_count", "rank", *city_cols
    )


def area_seller_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate paid units and distinct buyers over a cube of month, area and seller type.

    Missing dimension values become 'unknown', so null always marks a rolled-up dimension in a subtotal row.
    """
    payments = read_actions(spark, source).filter("kind = 'payment'")
    units = payments.selectExpr(
        "left(string(date), 7) AS month",
        "city_id",
        "user_id",
        "explode(pay_product_ids) AS product_id",
    )
    enriched = (
        units.groupBy(units.columns)
        .count()
        .join(read_table(spark, source, CITIES), "city_id", "left")
        .join(read_table(spark, source, PRODUCTS), "product_id", "left")
        .selectExpr("month", "area", "extend_info AS seller_type", "user_id", "count")
        .fillna("unknown")
    )
    return enriched.cube("month", "area", "seller_type").agg(
        expr("sum(count) AS paid_units"), expr("count(DISTINCT user_id) AS buyers")
    )
