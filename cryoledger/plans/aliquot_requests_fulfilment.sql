-- Aliquots of the patients that a request names by id, MRN or name, and those still available.
WITH names AS (
  SELECT DISTINCT request_id, split_part(value, ' ', 1) AS first_name,
         CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) ELSE '' END AS last_name
  FROM lookup_requests WHERE kind = 'Names'
),
wanted AS (
  SELECT request_id, try_cast(value AS BIGINT) AS pid FROM lookup_requests WHERE kind = 'PID'
  UNION SELECT request_id, pid FROM lookup_requests r JOIN id_feeds i ON r.value = i.mrn WHERE kind = 'MRN'
  UNION SELECT f.request_id, pid FROM names f JOIN id_feeds i ON f.first_name = i.first_name
        JOIN names l ON l.request_id = f.request_id AND l.last_name = i.last_name
),
aliquots AS (SELECT DISTINCT pid, box, position, status, volume_ml FROM aliquot_rows),
found AS (
  SELECT request_id, volume_ml, coalesce(status NOT LIKE '%Not Available%', true) AS free FROM wanted JOIN aliquots USING (pid)
)
SELECT r.request_id, count(f.request_id) AS n_aliquots, count(*) FILTER (f.free) AS n_available,
       sum(f.volume_ml) FILTER (f.free) AS volume_available
FROM (SELECT DISTINCT request_id FROM lookup_requests) r LEFT JOIN found f ON f.request_id = r.request_id
GROUP BY r.request_id
