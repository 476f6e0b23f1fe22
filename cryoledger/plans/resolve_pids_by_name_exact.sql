-- Pids of identity rows whose name pair equals a requested line.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
names AS (
  SELECT DISTINCT request_id, CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS first_name, CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) ELSE '' END AS last_name
  FROM lookup_requests WHERE kind = 'Names'
)
SELECT n.request_id, i.pid FROM identity i JOIN names n ON i.first_name = n.first_name AND i.last_name = n.last_name
