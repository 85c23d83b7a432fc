SELECT log_id, count(event) AS event_count, count(*) - count(event) AS damaged_lines,
       count(event) - count(DISTINCT event) AS retries,
       min(logged_at) AS started_at,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000000 AS duration_s,
       last(event ORDER BY line_no) FILTER (well_formed) AS last_event,
       last(records ORDER BY line_no) FILTER (event = 'CLEANING_COMPLETED') AS cleaned_records,
       CASE WHEN bool_or(event = 'OUTPUT_CREATED') THEN 'published'
            WHEN last(status ORDER BY line_no) FILTER (event = 'VALIDATION_COMPLETED') = 'FAIL' THEN 'failed_validation'
            ELSE 'incomplete' END AS outcome
FROM audit_log_events GROUP BY log_id HAVING bool_or(well_formed)
