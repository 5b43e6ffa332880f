SELECT src_no, feed, channel AS channel_text, v_channel AS channel FROM cleansed
