SELECT item_code::VARCHAR AS item_code, avg(DISTINCT amount) AS loss_rate_pct
FROM raw_figures WHERE source_name = 'loss_rate' AND amount >= 0 AND amount < 100 GROUP BY ALL
