WITH free AS (
    SELECT DISTINCT box, position, pid, specimen_id
    FROM aliquot_rows
    WHERE status IS NULL OR NOT contains(status, 'Not Available')
), placed AS (
    SELECT *, row_number() OVER (ORDER BY pid NULLS LAST, specimen_id, box, position) - 1 AS place
    FROM free
)
SELECT box, position, pid, specimen_id, place // 81 + 1 AS new_box, CAST(place % 81 + 1 AS INTEGER) AS new_position
FROM placed
