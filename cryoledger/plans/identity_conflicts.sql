-- Pids whose identity rows disagree on MRN, name or feed.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
per_pid AS (
  SELECT pid, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT mrn) AS BIGINT) AS n_mrn,
         CAST(count(DISTINCT CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN (first_name, last_name) END) AS BIGINT) AS n_names,
         CAST(count(DISTINCT db) AS BIGINT) AS n_db
  FROM identity WHERE pid IS NOT NULL GROUP BY pid
)
SELECT * FROM per_pid WHERE n_mrn > 1 OR n_names > 1 OR n_db > 1
