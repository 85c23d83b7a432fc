WITH raw AS (
    SELECT category_name, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS share
    FROM till_records JOIN item_master USING (item_code) WHERE category_name IS NOT NULL GROUP BY category_name
), cleaned AS (
    SELECT category_name, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS share
    FROM clean_transactions WHERE category_name IS NOT NULL GROUP BY category_name
)
SELECT category_name, coalesce(raw.n, 0) AS raw_rows, coalesce(cleaned.n, 0) AS cleaned_rows,
       round_even(coalesce(raw.share, 0), 3) AS raw_share_pct,
       round_even(coalesce(cleaned.share, 0), 3) AS cleaned_share_pct,
       round_even(coalesce(cleaned.share, 0) - coalesce(raw.share, 0), 3) + 0 AS change_pp,
       abs(coalesce(cleaned.share, 0) - coalesce(raw.share, 0)) > 2 AS flagged
FROM raw FULL JOIN cleaned USING (category_name)
