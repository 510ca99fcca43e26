text_requests AS (SELECT line_id, string_split(raw_line, ' ')[1] AS ip FROM log_text_lines)
