SELECT table_name, record_key, reason FROM refused_rows
