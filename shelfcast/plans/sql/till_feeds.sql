SELECT * FROM (VALUES (1, 'till_records'), (2, 'loyalty_till_records')) AS feeds(attempt, feed)
