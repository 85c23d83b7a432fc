SELECT file_id, column_no::INTEGER AS column_no, field AS column_name,
       regexp_matches(replace(lower(field), '_', ' '),
                      'customer id|loyalty id|receipt id|payment card|card number|phone|email|customer address|'
                      || 'billing address|shipping address|national id|passport|customer name|cardholder name')
           AS is_pii
FROM csv_fields WHERE record_no = 0
