SELECT * FROM newest_feed_lines
UNION ALL BY NAME
SELECT * EXCLUDE (unnamed_0_1, unnamed_0) FROM raw_sales ANTI JOIN sales_feed USING (id)
