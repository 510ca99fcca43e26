-- lines and words of text_files.
split_files AS (
    SELECT file_id, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces FROM text_files
),
lines AS (
    SELECT file_id, generate_subscripts(kept, 1) AS line_no, unnest(kept) AS line_text
    FROM (SELECT file_id, if(pieces[-1] = '', pieces[:-2], pieces) AS kept FROM split_files)
),
words AS (
    SELECT file_id, line_no, generate_subscripts(found, 1) AS word_no, lower(unnest(found)) AS word
    FROM (SELECT *, regexp_extract_all(line_text, '[A-Za-z0-9_]+') AS found FROM lines)
)
