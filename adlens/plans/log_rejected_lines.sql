SELECT line_id, value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM adlog_lines WHERE len(string_split(value, ',')) < 85
