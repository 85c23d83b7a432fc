WITH verdicts AS (
    SELECT attempt, feed,
           max(observed) FILTER (rule = 'row_count') AS candidate_rows,
           (count(*) FILTER (NOT success))::INTEGER AS rules_failed,
           bool_and(success) AS promoted
    FROM till_feeds JOIN item_day_quality_gate USING (feed) GROUP BY attempt, feed
), visible AS (
    SELECT *, arg_max(feed, attempt) FILTER (promoted) OVER (ORDER BY attempt) AS published_feed FROM verdicts
)
SELECT attempt, v.feed, candidate_rows, rules_failed, promoted,
       count(d.feed) AS published_rows, coalesce(sum(daily_demand_kg), 0) AS published_demand_kg
FROM visible v LEFT JOIN feed_item_days d ON d.feed = v.published_feed
GROUP BY ALL
