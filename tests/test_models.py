"""Test model accuracy on holdout dates excluded from training."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail import jobs
from shoptrail.models.classifier import fit_encoding
from shoptrail.session import default_settings
from tests.made_up import (
    JUNE_24_MS,
    make_action,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import (
    get_final_plan,
    job_name,
    run_duckdb_query,
    rows,
    to_sorted_rows,
    run_reference_sql,
)

pytestmark = pytest.mark.filterwarnings("error:.*had not (converged|settled)")


def area_under_curve(predictions, label_col):
    is_positive = predictions[label_col].to_numpy()
    n_pos = is_positive.sum()
    return (
        predictions.probability.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(predictions) - n_pos))


def test_session_order_model_auc_and_calibration(spark, shop):
    predictions = jobs.session_order_model(spark, shop).toPandas()
    assert area_under_curve(predictions, "ordered") >= 0.6
    assert abs(predictions.probability.mean() - predictions.ordered.mean()) <= 0.05


def test_user_return_model_auc(spark, shop):
    assert (
        area_under_curve(jobs.user_return_model(spark, shop).toPandas(), "returned")
        >= 0.58
    )


def test_ad_click_model_auc_and_calibration(spark, shop):
    predictions = jobs.ad_click_model(spark, shop).toPandas()
    assert area_under_curve(predictions, "clicked") >= 0.62
    assert abs(predictions.probability.mean() - predictions.clicked.mean()) <= 0.03


LABEL_QUERIES = {
    jobs.session_order_model: """
        SELECT session_id, bool_or(kind = 'order') FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY session_id
        HAVING min(ts) >= '2019-06-25' AND (min(ts) FILTER (kind = 'order') < min(ts) + INTERVAL 60 SECONDS) IS NOT TRUE
    """,
    jobs.user_return_model: """
        SELECT user_id, count(DISTINCT day) FILTER (day < '2019-06-25') AS history_days,
            bool_or(day BETWEEN '2019-06-25' AND '2019-07-08')
        FROM actions GROUP BY user_id HAVING history_days > 0
    """,
    jobs.ad_click_model: """
        SELECT shard, log_offset, EXISTS (
            FROM clicks c WHERE c.user_id = i.user_id AND c.ad_id = i.ad_id AND c.ms BETWEEN i.ms AND i.ms + 600000
        )
        FROM impressions i WHERE ts >= '2019-06-25'
    """,
}


@pytest.mark.parametrize("job", LABEL_QUERIES, ids=job_name)
def test_predictions_have_expected_rows_and_labels(spark, odd_shop, hot_groups, job):
    predictions = rows(job(spark, odd_shop, learn_before="2019-06-25"))
    assert predictions and [row[:-1] for row in predictions] == to_sorted_rows(
        run_duckdb_query(odd_shop, LABEL_QUERIES[job])
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_future_data_does_not_leak_into_predictions(spark, odd_shop, tmp_path):
    tables = generate_edge_case_tables()
    tables["user_visit_action"] = [
        row for row in tables["user_visit_action"] if (row["date"] or "") < "2019-06-25"
    ]
    tables["ads_log"] = [
        row
        for row in tables["ads_log"]
        if (row["line"] or "") < str(JUNE_24_MS + 86_400_000)
    ]
    truncated_source = write_tables(tmp_path, **tables)
    for job in (
        jobs.user_return_model,
        jobs.ad_click_model,
        jobs.category_click_forecast,
    ):
        full, truncated = (
            rows(job(spark, source, "2019-06-25"))
            for source in (odd_shop, truncated_source)
        )
        assert [row[-1] for row in full] == pytest.approx(
            [row[-1] for row in truncated], abs=1e-9
        )


def test_session_prediction_ignores_actions_after_first_minute(
    spark, odd_shop, tmp_path
):
    cutoffs_sql = "SELECT session_id, min(ts) + INTERVAL 1 MINUTE FROM steps WHERE ts < '3000-01-01' GROUP BY ALL"
    tables = generate_edge_case_tables()
    cutoffs = dict(to_sorted_rows(run_duckdb_query(odd_shop, cutoffs_sql)))
    tables["user_visit_action"] = [
        row
        for row in tables["user_visit_action"]
        if (row["action_time"] or "")
        < max("2019-06-25", str(cutoffs.get(row["session_id"], "never")))
    ]
    sources = (odd_shop, write_tables(tmp_path, **tables))
    full, truncated = (
        rows(jobs.session_order_model(spark, source, "2019-06-25"))
        for source in sources
    )
    assert any(ordered for _, ordered, _ in full) and not any(
        ordered for _, ordered, _ in truncated
    )
    assert [row[-1] for row in full] == pytest.approx(
        [row[-1] for row in truncated], abs=1e-9
    )


def test_encoding_has_no_collisions_and_ignores_unseen_values(spark):
    ads_df = spark.range(20_003).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id) END AS ad"
    )
    encoded = (
        fit_encoding(ads_df.where("id != 2"), ["ad"])(ads_df)
        .select("id", "_features")
        .collect()
    )
    feature_indices = {row.id: tuple(row["_features"].indices) for row in encoded}
    assert (
        feature_indices.pop(2) == ()
        and len(set(feature_indices.values()) - {()}) == 20_002
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (jobs.ad_click_model, "max_iterations"),
        (jobs.user_segments, "max_iterations"),
        (jobs.product_communities, "max_sweeps"),
    ],
    ids=["clicks", "segments", "communities"],
)
def test_warns_when_iteration_limit_is_reached_before_convergence(
    spark, odd_shop, job, limit
):
    with pytest.warns(UserWarning, match="had not (converged|settled)"):
        job(spark, odd_shop, **{limit: 1})


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path, user_visit_action=[make_action("s", "2019-06-30 10:00:00")]
    )
    assert rows(jobs.session_order_model(spark, source)) == [("s", False, 0.5)]


def test_forecast_beats_seasonal_naive_baseline(spark, shop):
    forecast = jobs.category_click_forecast(spark, shop).toPandas()
    errors = (
        forecast[["forecast", "naive_clicks"]]
        .sub(forecast.actual_clicks, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast <= 0.95 * errors.naive_clicks


def test_forecast_covers_every_known_category_and_day(spark, odd_shop):
    forecast = rows(jobs.category_click_forecast(spark, odd_shop))
    counts_sql = "SELECT click_category_id, day - DATE '2019-07-01', count(*) FROM actions WHERE kind = 'click' GROUP BY ALL"
    counts = Counter(
        {
            (category, day): count
            for category, day, count in to_sorted_rows(
                run_duckdb_query(odd_shop, counts_sql).drop_null()
            )
        }
    )
    known_categories = sorted({category for category, day in counts if day < 0})
    assert [
        (category, date.day - 1, actual, naive)
        for category, date, actual, naive, _ in forecast
    ] == [
        (category, day, counts[category, day], counts[category, day - 7])
        for category in known_categories
        for day in range(7)
    ]
    assert all(0 <= row[-1] <= max(counts.values()) for row in forecast)


def test_forecast_uses_old_clicks_and_is_robust_to_outlier_date(spark, tmp_path):
    def run_forecast(name, *days):
        clicks = [
            make_action("s", f"{day} 10:00:00", click_category_id=1) for day in days
        ]
        source = write_tables(tmp_path / name, user_visit_action=clicks)
        return [row[-1] for row in rows(jobs.category_click_forecast(spark, source))]

    assert min(run_forecast("old", *["2019-04-07"] * 5000)) > 3
    june_dates = [
        f"2019-06-{day:02d}"
        for day in range(3, 31)
        for _ in range(400 if day % 7 == 3 else 100)
    ]
    assert run_forecast("stray", "0001-01-01", *june_dates) == pytest.approx(
        [400, *[100] * 6], rel=0.01
    )


CLICKS_AFTER_SEARCHES_SQL = """
    SELECT c.ts >= '2019-06-24', keyword, click_category_id
    FROM (FROM actions WHERE kind = 'click' AND session_id IS NOT NULL AND ts IS NOT NULL) c
    ASOF LEFT JOIN (
        SELECT session_id, ts, min(lower(trim(search_keyword, ' '))) AS keyword
        FROM actions WHERE kind = 'search' AND trim(search_keyword, ' ') != '' GROUP BY ALL
    ) s ON c.session_id = s.session_id AND c.ts > s.ts
"""


def test_search_category_model_beats_popularity_baseline(spark, shop):
    predictions = collect_ranked_lists(jobs.search_category_model(spark, shop))
    clicks = to_sorted_rows(run_duckdb_query(shop, CLICKS_AFTER_SEARCHES_SQL))
    train_counts = Counter(
        category for is_holdout, _, category in clicks if not is_holdout
    )
    baseline = sorted(
        train_counts, key=lambda category: (-train_counts[category], category)
    )[:3]
    holdout = [
        (keyword, category)
        for is_holdout, keyword, category in clicks
        if is_holdout and keyword
    ]
    assert sum(
        category in predictions[keyword] for keyword, category in holdout
    ) >= 1.8 * sum(c in baseline for _, c in holdout)


def test_search_categories_fall_back_from_clicks_to_tokens_to_popularity(
    spark, tmp_path, hot_groups
):
    def make_session_actions(session_id, day, *events):
        event_fields = [
            {"search_keyword" if isinstance(value, str) else "click_category_id": value}
            for _, value in events
        ]
        return [
            make_action(session_id, f"2019-06-{day} 10:00:0{second}", **fields)
            for (second, _), fields in zip(events, event_fields)
        ]

    actions = [
        *make_session_actions(
            "a",
            20,
            (0, " Green Tea"),
            (0, "mug"),
            (0, 1),
            (1, 7),
            (2, " "),
            (3, 8),
            (3, "mug"),
            (4, 9),
        ),
        *make_session_actions("b", 21, (0, "green tea"), (1, 8)),
        *make_session_actions(
            "c", 22, *[(0, category) for category in (1, 1, 1, 2, 2, 2)]
        ),
        *make_session_actions(
            "d",
            25,
            (0, "black tea"),
            (1, 50),
            (2, "sofa"),
            (3, 50),
            (4, "mug"),
            (5, 50),
        ),
    ]
    predictions = collect_ranked_lists(
        jobs.search_category_model(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
    )
    assert predictions == {
        "green tea": [8, 7, 1],
        "mug": [9, 1, 2],
        "black tea": [8, 7, 1],
        "sofa": [1, 2, 8],
    }


def test_long_keywords_use_all_tokens_without_broadcast(spark, tmp_path):
    long_keywords = [
        " ".join(f"w{i}x{j}" for j in range(1000)) + " tea" for i in range(5)
    ]
    actions = [
        make_action("a", "2019-06-20 10:00:00", search_keyword="tea"),
        make_action("a", "2019-06-20 10:00:01", click_category_id=7),
        *[
            make_action("b", "2019-06-20 10:00:00", click_category_id=category)
            for category in (1, 1, 2, 2)
        ],
        *[
            make_action("c", "2019-06-25 10:00:00", search_keyword=keyword)
            for keyword in long_keywords
        ],
    ]
    with default_settings(spark, {"spark.sql.maxBroadcastTableSize": "16m"}):
        predictions_df = jobs.search_category_model(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
        assert collect_ranked_lists(predictions_df) == dict.fromkeys(
            ["tea", *long_keywords], [7, 1, 2]
        )
        assert "BroadcastExchange" not in get_final_plan(predictions_df)


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for key, rank, item in rows(df):
        ranked_lists[key].append(item)
        assert rank == len(set(ranked_lists[key]))
    return ranked_lists


def get_clicked_products(source, date_filter):
    products_by_user = defaultdict(set)
    for user, product in to_sorted_rows(
        run_duckdb_query(
            source,
            f"SELECT user_id, product_id FROM product_clicks WHERE {date_filter}",
        )
    ):
        products_by_user[user].add(product)
    return products_by_user


def test_recommendations_beat_popularity_baseline(spark, shop):
    train = get_clicked_products(shop, "day < '2019-06-24'")
    holdout = get_clicked_products(shop, "day >= '2019-06-24'")
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: [p for p in popular_products if p not in seen][:10]
        for user, seen in train.items()
    }
    recommended = collect_ranked_lists(jobs.product_recommendations(spark, shop))

    def count_hits(ranked_lists):
        return sum(
            len(holdout[user].intersection(products))
            for user, products in ranked_lists.items()
        )

    assert all(len(set(recommended[user]) - seen) == 10 for user, seen in train.items())
    assert count_hits(recommended) >= 1.5 * count_hits(baseline)


def test_recommends_only_unseen_products_from_training_data(spark, odd_shop):
    train = get_clicked_products(odd_shop, "day < '2019-06-24'")
    known_products = set().union(*train.values())
    recommended = collect_ranked_lists(jobs.product_recommendations(spark, odd_shop))
    assert recommended.keys() <= train.keys()
    for user, seen in train.items():
        assert set(recommended[user]) <= known_products - seen and len(
            recommended[user]
        ) == min(10, len(known_products - seen))


def test_recommendations_fall_back_to_popularity_when_most_products_are_seen(
    spark, tmp_path
):
    seen = {1: range(60), 2: range(57), 3: range(45), 4: [59]}
    clicks = [
        make_action(
            None,
            "2019-06-01 10:00:00",
            user_id=user,
            click_category_id=1,
            click_product_id=product,
        )
        for user, products in seen.items()
        for product in products
    ]
    recommended = collect_ranked_lists(
        jobs.product_recommendations(
            spark, write_tables(tmp_path, user_visit_action=clicks)
        )
    )
    assert recommended == {2: [59, 57, 58], 3: list(range(45, 55)), 4: list(range(10))}


@pytest.mark.parametrize("tables", ["shop", "odd_shop"])
def test_related_products(spark, tables, request):
    source = request.getfixturevalue(tables)
    train_clicks_sql = """
        SELECT product_id, count(*) FROM product_clicks WHERE session_id IS NOT NULL AND ts < '2019-06-24' GROUP BY ALL
    """
    click_counts = dict(to_sorted_rows(run_duckdb_query(source, train_clicks_sql)))
    related = collect_ranked_lists(jobs.related_products(spark, source))
    assert related.keys() == click_counts.keys()
    for product, neighbours in related.items():
        assert (
            len(neighbours) == 5
            and product not in neighbours
            and set(neighbours) <= click_counts.keys()
        )

    if tables == "shop":
        transitions = to_sorted_rows(
            run_duckdb_query(
                source, "SELECT src, dst FROM product_moves WHERE ts >= '2019-06-24'"
            )
        )
        top_products = sorted(
            click_counts, key=lambda product: (-click_counts[product], product)
        )[:6]
        baseline_hits = sum(
            dst in [product for product in top_products if product != src][:5]
            for src, dst in transitions
        )
        assert (
            sum(dst in related[src] for src, dst in transitions)
            >= 2 * baseline_hits
            > 0
        )


@pytest.mark.parametrize(("tables", "min_modularity"), [("shop", 0.6), ("odd_shop", 0)])
def test_communities_meet_minimum_modularity(spark, tables, min_modularity, request):
    source = request.getfixturevalue(tables)
    assignments = rows(jobs.product_communities(spark, source))
    edges = to_sorted_rows(
        run_duckdb_query(source, "SELECT src, dst FROM product_moves")
    )
    assert [row[:2] for row in assignments] == sorted(
        Counter(node for edge in edges for node in edge).items()
    )
    community = {product: label for product, _, label in assignments}
    assert all(
        community[label] == label <= product for product, label in community.items()
    )

    volumes = Counter(community[node] for edge in edges for node in edge)
    internal_fraction = sum(
        community[src] == community[dst] for src, dst in edges
    ) / len(edges)
    assert (
        internal_fraction
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        >= min_modularity
    )


@pytest.mark.parametrize("tables", ["shop", "odd_shop"])
def test_segments_have_low_within_cluster_variance(spark, tables, request):
    source = request.getfixturevalue(tables)
    segments = rows(jobs.user_segments(spark, source))
    clicks = run_duckdb_query(
        source, "SELECT user_id, click_category_id FROM actions WHERE kind = 'click'"
    ).to_pandas()
    counts = (
        clicks.value_counts().unstack(fill_value=0).loc[lambda df: df.sum(axis=1) >= 10]
    )
    assert [row[:2] for row in segments] == list(counts.sum(axis=1).items())

    profiles = counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True)
    labels = np.array([segment for _, _, segment in segments])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "job", [jobs.product_communities, jobs.user_segments], ids=job_name
)
def test_clustering_is_deterministic(spark, shop, job):
    assert rows(job(spark, shop)) == rows(job(spark, shop))


def test_category_features_do_not_collide(spark, tmp_path):
    category_by_user = dict(enumerate([1, 4094, 1 + 2**40] * 10))
    clicks = [
        make_action("s", None, user_id=user, click_category_id=category)
        for user, category in category_by_user.items()
    ]
    segments = rows(
        jobs.user_segments(spark, write_tables(tmp_path, user_visit_action=clicks * 10))
    )
    assert (
        len({(category_by_user[user], segment) for user, _, segment in segments})
        == len({row[-1] for row in segments})
        == 3
    )


def test_fewer_users_than_segments(spark, tmp_path):
    clicks = [
        make_action("s", None, user_id=user, click_category_id=-5)
        for user in (1, 2)
        for _ in range(8 + user)
    ]
    assert rows(
        jobs.user_segments(spark, write_tables(tmp_path, user_visit_action=clicks))
    ) == [(2, 10, 0)]


def test_fraud_scores_agree_with_rule_based_detection(spark, shop):
    scores = jobs.ad_fraud_scores(spark, shop).toPandas().sort_values("user_id")
    click_counts = to_sorted_rows(
        run_duckdb_query(shop, "SELECT user_id, count(*) FROM clicks GROUP BY user_id")
    )
    assert list(zip(scores.user_id, scores.clicks)) == click_counts

    rules = (jobs.click_fraud_rings, jobs.ad_rapid_clickers, jobs.ad_area_hoppers)
    flagged_users = {
        user
        for rule in rules
        for user in run_reference_sql(rule, shop)["user_id"].to_pylist()
    }
    labelled = scores.assign(
        caught=scores.user_id.isin(flagged_users), probability=scores.score
    )
    assert area_under_curve(labelled, "caught") > 0.95
    assert 0 < scores.propose_ban.mean() < 0.05
    assert not (scores.propose_ban & scores.banned).any()
