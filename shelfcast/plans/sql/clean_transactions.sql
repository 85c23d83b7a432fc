SELECT * EXCLUDE (feed, sale_date, first_received_at) FROM feed_transactions WHERE feed = 'till_records'
