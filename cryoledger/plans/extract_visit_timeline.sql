-- Recorded visits joined to the draws that name them, and draws without a recorded visit.
WITH typed_draws AS (
  SELECT pid, vid AS visit_id, spid AS specimen_id,
         CASE WHEN regexp_matches(collection_date, '^\d{4}-\d{2}-\d{2}$') THEN strptime(collection_date, '%Y-%m-%d')
              WHEN regexp_matches(collection_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN strptime(collection_date, '%m/%d/%Y')
              ELSE strptime(collection_date, '%Y-%m-%d %H:%M:%S') END AS collection_date,
         CASE WHEN proc_type IN ('PBMC/DNA', 'PBMCs') THEN 'PBMC'
              WHEN proc_type IN ('PAXgene', 'RNA (Tempus or PAXgene)') THEN 'PAX'
              ELSE proc_type END AS proc_type
  FROM draw_feeds
  WHERE collection_date IS NOT NULL
),
draws AS (
  SELECT pid, visit_id, specimen_id, collection_date, proc_type,
         CASE proc_type WHEN 'Plasma' THEN 10.0 WHEN 'Serum' THEN 6.0 WHEN 'Whole Blood (for DNA)' THEN 0.0
                        WHEN 'PAX' THEN 2.5 WHEN 'PBMC' THEN 42.0 END::DOUBLE AS volume_drawn
  FROM typed_draws
),
visits AS (
  SELECT DISTINCT pid::BIGINT AS pid, vid, visit_date::TIMESTAMP AS visit_date, visit_type FROM extract_v
  UNION
  SELECT DISTINCT pid::BIGINT, vid, visit_date::TIMESTAMP, visit_type FROM extract_v_blood b
  WHERE NOT EXISTS (SELECT 1 FROM extract_v v WHERE v.pid = b.pid AND v.vid = b.vid)
),
drawn AS (
  SELECT pid, visit_id, count(DISTINCT specimen_id) AS n, min(collection_date) AS first_draw FROM draws GROUP BY ALL
)
SELECT coalesce(v.pid, d.pid) AS pid, coalesce(v.vid, d.visit_id) AS visit_id, v.vid IS NOT NULL AS recorded,
       v.visit_date, v.visit_type, coalesce(d.n, 0) AS n_draws, d.first_draw
FROM visits v FULL JOIN drawn d ON v.pid = d.pid AND v.vid = d.visit_id
