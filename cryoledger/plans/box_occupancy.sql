-- Rows, slots, available aliquots and patients per freezer box.
SELECT box, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT position) AS BIGINT) AS n_positions,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(status, 'Not Available'), false)) AS BIGINT) AS n_available,
       CAST(count(DISTINCT pid) AS BIGINT) AS n_patients
FROM aliquot_rows GROUP BY box
