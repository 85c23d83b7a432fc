WITH batched AS (
    SELECT date, item_code,
           CASE WHEN first_received_at < TIMESTAMPTZ '2023-06-23 18:00:00+00' THEN 1
                WHEN first_received_at < TIMESTAMPTZ '2023-06-25 18:00:00+00' THEN 2
                WHEN first_received_at < TIMESTAMPTZ '2023-06-27 18:00:00+00' THEN 3
                ELSE 4 END AS batch
    FROM feed_transactions WHERE feed = 'till_records'
), spans AS (
    SELECT date, item_code, min(batch) AS first_batch, max(batch) AS last_batch FROM batched GROUP BY ALL
)
SELECT * FROM item_day_demand JOIN spans USING (date, item_code)
