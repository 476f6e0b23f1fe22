-- Pids of identity rows whose MRN text equals a requested value.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
values_ AS (SELECT DISTINCT request_id, value FROM lookup_requests WHERE kind = 'MRN')
SELECT v.request_id, i.pid FROM values_ v JOIN identity i ON i.mrn = v.value
