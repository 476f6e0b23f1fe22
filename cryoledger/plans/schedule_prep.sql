-- Visit preparation per roster line.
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
lines AS (
  SELECT roster_id, clinic_date, CAST(generate_subscripts(string_split(names_raw, chr(10)), 1) - 1 AS BIGINT) AS line_no,
         unnest(string_split(names_raw, chr(10))) AS line
  FROM rosters
),
named AS (
  SELECT roster_id, clinic_date, line_no, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS first_name, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END AS last_name FROM lines
),
matched AS (
  SELECT n.roster_id, n.clinic_date, n.line_no, n.first_name, n.last_name, e.pid, e.mrn, e.cancer_type,
         e.consent_biobank, e.consent_blood
  FROM named n LEFT JOIN enrolment e ON n.first_name = e.first_name AND n.last_name = e.last_name
),
wanted AS (
  SELECT DISTINCT roster_id, pid, CAST(clinic_date - INTERVAL 56 DAY AS TIMESTAMP) AS since FROM matched WHERE pid IS NOT NULL
),
measures AS (
  SELECT w.roster_id, w.pid, max(collection_date) AS last_draw,
         sum(CASE WHEN collection_date >= w.since THEN volume_drawn END) AS volume_8wk,
         CAST(nullif(count(*) FILTER (WHERE proc_type = 'Whole Blood (for DNA)'), 0) AS BIGINT) AS n_whole_blood,
         CAST(nullif(count(*) FILTER (WHERE proc_type = 'Plasma'), 0) AS BIGINT) AS n_plasma,
         CAST(nullif(count(*) FILTER (WHERE proc_type = 'Serum'), 0) AS BIGINT) AS n_serum,
         CAST(nullif(count(*) FILTER (WHERE proc_type = 'PAX'), 0) AS BIGINT) AS n_pax,
         CAST(nullif(count(*) FILTER (WHERE proc_type = 'PBMC'), 0) AS BIGINT) AS n_pbmc
  FROM wanted w JOIN draws d ON d.pid = w.pid
  GROUP BY w.roster_id, w.pid
)
SELECT m.roster_id, m.line_no, m.first_name, m.last_name, m.pid, m.mrn, m.cancer_type,
       CASE WHEN m.pid IS NULL THEN 'NotFoundInCRT' ELSE m.consent_biobank END AS consent_biobank,
       m.consent_blood, x.last_draw, x.volume_8wk, x.n_whole_blood, x.n_plasma, x.n_serum, x.n_pax, x.n_pbmc
FROM matched m LEFT JOIN measures x ON x.roster_id = m.roster_id AND x.pid = m.pid
