-- Cumulative first samples per series at the end of each day.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
enrolment AS (
  SELECT t.pid, i.mrn, t.first_name, t.last_name, t.initial_visit,
         CASE t.cancer_type WHEN 0 THEN 'Control' WHEN 1 THEN 'Prostate' WHEN 2 THEN 'Renal' WHEN 3 THEN 'Bladder' WHEN 4 THEN 'Testicular'
              ELSE CASE WHEN t.cancer_type = floor(t.cancer_type) AND abs(t.cancer_type) < 1e15 THEN CAST(CAST(t.cancer_type AS BIGINT) AS VARCHAR) ELSE CAST(t.cancer_type AS VARCHAR) END END AS cancer_type,
         CASE t.consent_biobank WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 2 THEN 'Re-Approach' WHEN 3 THEN 'No_SeeComment'
              ELSE CASE WHEN t.consent_biobank = floor(t.consent_biobank) AND abs(t.consent_biobank) < 1e15 THEN CAST(CAST(t.consent_biobank AS BIGINT) AS VARCHAR) ELSE CAST(t.consent_biobank AS VARCHAR) END END AS consent_biobank,
         CASE t.consent_blood WHEN 0 THEN 'No' WHEN 1 THEN 'Yes'
              ELSE CASE WHEN t.consent_blood = floor(t.consent_blood) AND abs(t.consent_blood) < 1e15 THEN CAST(CAST(t.consent_blood AS BIGINT) AS VARCHAR) ELSE CAST(t.consent_blood AS VARCHAR) END END AS consent_blood,
         t.most_recent_blood,
         CASE t.oncologist WHEN 1 THEN 'OncA' WHEN 2 THEN 'OncB' WHEN 3 THEN 'OncC' WHEN 4 THEN 'OncD'
              ELSE CASE WHEN t.oncologist = floor(t.oncologist) AND abs(t.oncologist) < 1e15 THEN CAST(CAST(t.oncologist AS BIGINT) AS VARCHAR) ELSE CAST(t.oncologist AS VARCHAR) END END AS oncologist,
         t.consented_by, t.sheet AS clinic
  FROM tracker_rows t
  LEFT JOIN (SELECT pid, mrn FROM identity WHERE pid IS NOT NULL) i ON t.pid = i.pid
  WHERE t.pid IS NOT NULL
),
typed_draws AS (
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
samples AS (
  SELECT DISTINCT e.cancer_type, d.collection_date, d.pid, d.proc_type
  FROM draws d JOIN enrolment e ON d.pid = e.pid
  WHERE e.cancer_type IS NOT NULL AND d.proc_type IS NOT NULL
),
first_kept AS (
  SELECT cancer_type, collection_date, pid, proc_type FROM (
    SELECT *, row_number() OVER (PARTITION BY pid, proc_type ORDER BY cancer_type, collection_date) AS rn FROM samples
  ) WHERE rn = 1
),
daily AS (
  SELECT cancer_type, proc_type, CAST(collection_date AS DATE) AS day, count(*) AS n FROM first_kept GROUP BY ALL
),
days AS (SELECT DISTINCT CAST(collection_date AS DATE) AS day FROM first_kept),
series AS (SELECT DISTINCT cancer_type, proc_type FROM first_kept WHERE cancer_type <> 'Control'),
curve AS (
  SELECT s.cancer_type, s.proc_type, d.day,
         CAST(sum(coalesce(k.n, 0)) OVER (PARTITION BY s.cancer_type, s.proc_type ORDER BY d.day) AS BIGINT) AS samples
  FROM days d CROSS JOIN series s
  LEFT JOIN daily k ON k.cancer_type = s.cancer_type AND k.proc_type = s.proc_type AND k.day = d.day
)
SELECT * FROM curve
