SELECT * FROM ({{latest_feed_rows}})
