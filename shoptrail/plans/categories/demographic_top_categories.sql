WITH counts AS (
    SELECT CASE WHEN upper(gender) IN ('F', 'M') THEN upper(gender) ELSE 'unknown' END AS gender,
        CASE WHEN age BETWEEN 1 AND 99 THEN age // 10 * 10 ELSE -1 END::BIGINT AS age_band,
        click_category_id AS category_id, count(*) AS click_count
    FROM actions JOIN user_info USING (user_id)
    WHERE kind = 'click'
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY gender, age_band ORDER BY click_count DESC, category_id) AS rank,
    click_count / sum(click_count) OVER (PARTITION BY gender, age_band) AS share,
    share / (sum(click_count) OVER (PARTITION BY category_id) / sum(click_count) OVER ()) AS lift
FROM counts
QUALIFY rank <= 5
