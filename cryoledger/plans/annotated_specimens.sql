-- Each specimen with what was known of its patient when it was taken.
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
specimens AS (SELECT DISTINCT specimen_id, pid, collection_date, proc_type FROM draws),
latest AS (
  SELECT s.specimen_id, d.stage, d.gleason::BIGINT AS gleason
  FROM specimens s JOIN extract_d d ON d.pid::BIGINT = s.pid AND d.dx_date::TIMESTAMP <= s.collection_date
  QUALIFY row_number() OVER (PARTITION BY s.specimen_id ORDER BY d.dx_date::TIMESTAMP DESC, d.dx_seq::BIGINT DESC) = 1
)
SELECT s.specimen_id, s.pid, s.collection_date, s.proc_type, p.sex,
       date_sub('year', p.birth_date::DATE, s.collection_date::DATE)::INT AS age, l.stage, l.gleason,
       EXISTS (SELECT 1 FROM metastases_rows m WHERE m.pid = s.pid AND m.confirmed = 'Y' AND m.met_date::DATE <= s.collection_date::DATE) AS metastatic
FROM specimens s LEFT JOIN extract_p p ON p.pid::BIGINT = s.pid LEFT JOIN latest l ON l.specimen_id = s.specimen_id
