WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, file_line_id, status)
    FROM parsed_file_lines WHERE status = 'loaded'
    QUALIFY file_line_id = max(file_line_id) OVER (PARTITION BY order_line_id)
)
SELECT *, if(order_line_id IN (SELECT order_line_id FROM lines), 'updated', 'inserted')
    AS merge_action
FROM winners
UNION ALL
SELECT * EXCLUDE (entered_at), 'kept' FROM lines ANTI JOIN winners USING (order_line_id)
