-- Pids of identity rows whose first and last names each occur in the request.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
names AS (
  SELECT DISTINCT request_id, CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS first_name, CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) ELSE '' END AS last_name
  FROM lookup_requests WHERE kind = 'Names'
),
by_name AS (
  SELECT f.request_id, i.pid
  FROM identity i
  JOIN (SELECT DISTINCT request_id, first_name FROM names) f ON i.first_name = f.first_name
  WHERE EXISTS (SELECT 1 FROM names l WHERE l.request_id = f.request_id AND l.last_name = i.last_name)
)
SELECT request_id, pid FROM by_name
