-- Every top-level key of every object, with its place in the line and the JSON text of its value.
-- uses: feed_lines
SELECT feed, file_path, line_no, landed_at, member.key AS json_key, member.id AS place,
       member.value::VARCHAR AS json_text
FROM feed_lines, json_each(CASE WHEN is_object THEN json_line ELSE '{}' END) AS member
