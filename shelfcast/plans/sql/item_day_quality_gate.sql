WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY feed, date, item_code) AS same_key FROM feed_item_days
), totals AS (
    SELECT feed, count(DISTINCT item_code) AS items,
           0 AS date_exists, 0 AS item_code_exists, 0 AS demand_exists, 0 AS item_code_is_string,
           0 AS demand_is_double,
           count(same_key) - count(date) AS date_not_null,
           count(same_key) - count(item_code) AS item_code_not_null,
           count(*) FILTER (item_code = '') AS item_code_not_empty,
           count(*) FILTER (same_key > 1) AS key_unique,
           count(*) FILTER (date < DATE '2020-07-01' OR date > DATE '2023-06-30') AS date_in_range,
           count(same_key) AS row_count,
           count(*) FILTER (daily_demand_kg < 0) AS negative_demand
    FROM till_feeds LEFT JOIN keyed USING (feed) GROUP BY feed
), checked AS (
    SELECT feed, rule, rule <> 'negative_demand' AS blocking, observed,
           CASE rule WHEN 'negative_demand' THEN true
                     WHEN 'row_count' THEN observed BETWEEN 1000 AND greatest(300000, 1095 * items)
                     ELSE observed = 0 END AS success
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (feed, items)) INTO NAME rule VALUE observed)
)
SELECT *,
       100 * count(*) FILTER (blocking AND success) OVER (PARTITION BY feed) / 11 AS suite_success_pct,
       bool_and(success) OVER (PARTITION BY feed) AS suite_success
FROM checked
