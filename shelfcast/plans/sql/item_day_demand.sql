SELECT * EXCLUDE (feed) FROM feed_item_days WHERE feed = 'till_records'
