SELECT log_partition, log_offset, ts_text, event_ts, event_second FROM decoded_messages
