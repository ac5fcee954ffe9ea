SELECT * EXCLUDE (dump) FROM dump_values WHERE field_count > 0
