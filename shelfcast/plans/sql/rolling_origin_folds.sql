WITH period AS (
    SELECT min(date) AS first_date, max(date) - min(date) AS span FROM train_days
), folds AS (
    SELECT unnest([1, 2, 3]) AS fold,
           first_date + unnest([180, ceil((span + 150) / 2), span - 30])::INTEGER AS val_start
    FROM period
)
SELECT fold, val_start, val_start + 29 AS val_end,
       count(*) FILTER (date < val_start) AS fit_rows,
       count(*) FILTER (date >= val_start) AS val_rows,
       count(DISTINCT item_code) FILTER (date >= val_start) AS val_items
FROM folds JOIN train_days ON date <= val_start + 29
GROUP BY fold, val_start HAVING fit_rows > 0 AND val_rows > 0
