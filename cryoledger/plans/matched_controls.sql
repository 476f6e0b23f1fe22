-- The four controls nearest in age to each patient with confirmed metastases, of the same sex and site.
WITH eligible AS (
  SELECT DISTINCT p.pid, p.sex, d.primary_site, CAST(CAST(p.birth_date AS TIMESTAMP) AS DATE) AS born
  FROM extract_p p JOIN extract_d d ON CAST(d.pid AS BIGINT) = CAST(p.pid AS BIGINT) AND CAST(d.dx_seq AS BIGINT) = 1
  WHERE p.sex IS NOT NULL AND p.birth_date IS NOT NULL AND d.primary_site IS NOT NULL
    AND CAST(p.pid AS BIGINT) IN (SELECT pid FROM aliquot_rows WHERE pid IS NOT NULL AND coalesce(status NOT LIKE '%Not Available%', true))
),
pairs AS (
  SELECT CAST(a.pid AS BIGINT) AS case_pid, CAST(b.pid AS BIGINT) AS control_pid, abs(date_diff('day', a.born, b.born)) AS days_apart
  FROM eligible a JOIN eligible b USING (sex, primary_site)
  WHERE CAST(a.pid AS BIGINT) IN (SELECT pid FROM metastases_rows WHERE confirmed = 'Y')
    AND CAST(b.pid AS BIGINT) NOT IN (SELECT pid FROM metastases_rows)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_pid ORDER BY days_apart, control_pid) AS match_no FROM pairs
)
SELECT case_pid, CAST(match_no AS INTEGER) AS match_no, control_pid, CAST(days_apart AS INTEGER) AS days_apart
FROM ranked WHERE match_no <= 4
