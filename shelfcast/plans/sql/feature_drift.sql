WITH observed AS (
    SELECT split_name = 'train' AS in_train, unnest(['lag_1', 'roll_mean_7']) AS feature,
           unnest([lag_1, roll_mean_7]) AS amount
    FROM (SELECT 1) LEFT JOIN split_rows ON true
), shares AS (
    SELECT *,
           count(*) FILTER (in_train) OVER so_far / nullif(count(*) FILTER (in_train) OVER whole, 0) AS train_share,
           count(*) FILTER (NOT in_train) OVER so_far / nullif(count(*) FILTER (NOT in_train) OVER whole, 0)
               AS holdout_share
    FROM observed
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(amount, 6))
)
SELECT feature, count(*) FILTER (in_train) AS train_n, count(*) FILTER (NOT in_train) AS holdout_n,
       avg(amount) FILTER (in_train) AS train_mean, avg(amount) FILTER (NOT in_train) AS holdout_mean,
       max(abs(train_share - holdout_share)) AS ks_distance
FROM shares GROUP BY feature
