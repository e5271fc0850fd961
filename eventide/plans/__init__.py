"""Named end-to-end queries. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the recorded feeds (order_feed, activity_feed,
view_feed) and the product catalog (products) as Parquet tables.
"""
