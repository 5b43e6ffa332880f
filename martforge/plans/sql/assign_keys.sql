SELECT src_no, feed, row_id, ta_insert_dt FROM union_feeds
