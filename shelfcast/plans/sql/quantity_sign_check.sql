SELECT f.feed,
       count(*) FILTER (sale_or_return = 'sale') AS sale_rows,
       count(*) FILTER (sale_or_return = 'return') AS return_rows,
       count(t.feed) - sale_rows - return_rows AS other_rows,
       count(*) FILTER (sale_or_return = 'sale' AND quantity_kg < 0) AS sale_rows_negative,
       count(*) FILTER (sale_or_return = 'return' AND quantity_kg >= 0) AS return_rows_not_negative,
       sale_rows_negative = 0 AND return_rows_not_negative = 0 AS consistent
FROM till_feeds f LEFT JOIN feed_transactions t ON t.feed = f.feed
GROUP BY f.feed
