WITH lines AS (
    SELECT DISTINCT log_id, line_no, if(json_valid(line_text), line_text, '{}') AS object
    FROM audit_log_lines WHERE regexp_matches(line_text, '[^\pZ\t-\r\x85]')
), events AS (
    SELECT log_id, line_no,
           TRY_CAST(object ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS logged_at,
           object ->> 'event' AS event,
           if(json_type(object, '$.status') = 'VARCHAR', object ->> 'status', NULL) AS status,
           if(json_type(object, '$.records') LIKE '%BIGINT', TRY_CAST(object ->> 'records' AS BIGINT), NULL) AS records,
           array_to_string(list_sort([k FOR k IN json_keys(object) IF k NOT IN ('timestamp', 'event')]), ',')
               AS context_keys
    FROM lines
    WHERE json_type(object, '$.event') = 'VARCHAR' AND logged_at IS NOT NULL
      AND regexp_matches(object ->> 'timestamp', 'T.*(Z|[+-][0-9:]+)$')
)
SELECT log_id, line_no, event IS NOT NULL AS well_formed, events.* EXCLUDE (log_id, line_no)
FROM lines LEFT JOIN events USING (log_id, line_no)
