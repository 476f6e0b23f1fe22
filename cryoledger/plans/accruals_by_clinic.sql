-- Cumulative consented enrolments per clinic and month.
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
kept AS (
  SELECT clinic AS cat, last_day(initial_visit) AS month FROM enrolment
  WHERE consent_biobank = 'Yes' AND initial_visit IS NOT NULL 
),
counts AS (SELECT cat, month, count(*) AS n FROM kept GROUP BY cat, month),
months AS (SELECT DISTINCT month FROM kept),
cats AS (SELECT DISTINCT cat FROM kept),
curve AS (
  SELECT c.cat AS clinic, m.month,
         CAST(sum(coalesce(k.n, 0)) OVER (PARTITION BY c.cat ORDER BY m.month) AS BIGINT) AS accruals
  FROM months m CROSS JOIN cats c LEFT JOIN counts k ON k.cat = c.cat AND k.month = m.month
)
SELECT * FROM curve
