-- Groups of pids linked by shared MRNs, directly or through a chain.
WITH RECURSIVE identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
links AS (SELECT DISTINCT pid, mrn FROM identity WHERE pid IS NOT NULL AND mrn IS NOT NULL),
edges AS (SELECT DISTINCT a.pid AS src, b.pid AS dst FROM links a JOIN links b ON a.mrn = b.mrn),
reach(src, dst) AS (
  SELECT DISTINCT pid, pid FROM identity WHERE pid IS NOT NULL
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
groups AS (SELECT src AS pid, min(dst) AS group_id FROM reach GROUP BY src)
SELECT pid, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS n_pids FROM groups
