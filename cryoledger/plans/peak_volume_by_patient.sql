-- For each day with a draw, the volume of the 56 days before it and of that day; the greatest counts.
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
single AS (SELECT DISTINCT pid, specimen_id, collection_date::DATE AS day, volume_drawn FROM draws WHERE volume_drawn IS NOT NULL),
sums AS (
  SELECT a.pid, a.day, sum(b.volume_drawn) AS volume
  FROM (SELECT DISTINCT pid, day FROM single) a JOIN single b ON a.pid = b.pid AND b.day BETWEEN a.day - 56 AND a.day
  GROUP BY ALL
)
SELECT pid, volume AS peak_volume, day AS peak_day FROM sums
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY volume DESC, day) = 1
