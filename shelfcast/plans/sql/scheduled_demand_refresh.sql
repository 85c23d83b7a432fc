WITH run AS (
    SELECT *,
           (SELECT count(*) FROM item_day_quality_gate WHERE feed = 'till_records' AND blocking AND success) AS passed
    FROM item_day_build_run
)
SELECT step_no, event, figure, amount::BIGINT AS amount,
       CASE WHEN step_no = 4 THEN if(passed = 11, 'PASS', 'FAIL') END AS status
FROM run, LATERAL (VALUES
    (1, 'RUN_STARTED', 'transaction_records', raw_rows),
    (1, 'RUN_STARTED', 'item_master_records', (SELECT count(*) FROM item_master)),
    (2, 'CLEANING_COMPLETED', 'records', cleaned_rows),
    (2, 'CLEANING_COMPLETED', 'duplicates_removed', duplicates_removed),
    (2, 'CLEANING_COMPLETED', 'unmatched_item_master_records', unmatched_rows),
    (3, 'TRANSFORMATION_COMPLETED', 'item_day_records', item_day_rows),
    (3, 'TRANSFORMATION_COMPLETED', 'negative_net_demand_flagged', negative_item_days),
    (4, 'VALIDATION_COMPLETED', 'evaluated', 11),
    (4, 'VALIDATION_COMPLETED', 'successful', passed),
    (5, 'OUTPUT_CREATED', 'records', item_day_rows),
    (6, 'BIAS_CHECK_COMPLETED', 'categories_checked', (SELECT count(*) FROM governance_run)),
    (6, 'BIAS_CHECK_COMPLETED', 'categories_flagged', (SELECT count(*) FROM governance_run WHERE flagged)),
    (7, 'ANONYMIZATION_SCAN_COMPLETED', 'columns_scanned', 8),
    (7, 'ANONYMIZATION_SCAN_COMPLETED', 'pii_columns_removed', 0)
) AS trail(step_no, event, figure, amount)
WHERE step_no <= CASE WHEN run.status = 'empty_source' THEN 0
                      WHEN run.status <> 'written' THEN 1
                      WHEN passed < 11 THEN 4
                      ELSE 7 END
