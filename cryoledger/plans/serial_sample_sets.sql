WITH RECURSIVE free AS (
    SELECT DISTINCT box, position, pid, processing_type, CAST(collection_date AS DATE) AS day
    FROM aliquot_rows
    WHERE (status IS NULL OR NOT contains(status, 'Not Available')) AND pid IS NOT NULL AND collection_date IS NOT NULL
), daily AS (
    SELECT pid, processing_type, day, count(*) AS n FROM free GROUP BY ALL
), members AS (
    SELECT pid, processing_type, 1 AS member_no, min(day) AS day FROM daily GROUP BY pid, processing_type
    UNION ALL
    SELECT m.pid, m.processing_type, m.member_no + 1, min(d.day)
    FROM members m JOIN daily d
      ON d.pid = m.pid AND d.processing_type IS NOT DISTINCT FROM m.processing_type AND d.day >= m.day + 90
    GROUP BY m.pid, m.processing_type, m.member_no
)
SELECT m.pid, m.processing_type, m.member_no, m.day AS collection_day,
       CAST(count(*) OVER (PARTITION BY m.pid, m.processing_type) AS INTEGER) AS n_members, d.n AS n_aliquots
FROM members m JOIN daily d
  ON d.pid = m.pid AND d.processing_type IS NOT DISTINCT FROM m.processing_type AND d.day = m.day
