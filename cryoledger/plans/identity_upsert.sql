-- Keyed identity: per (pid, db) the row with the latest export, ties to the greatest names.
WITH keyed AS (
  SELECT pid, CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db,
         mrn, first_name, last_name, exported_at
  FROM id_feeds WHERE pid IS NOT NULL
)
SELECT pid, db, mrn, first_name, last_name, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pid, db ORDER BY exported_at DESC NULLS LAST, mrn DESC NULLS LAST,
                                                          first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM keyed
) WHERE rn = 1
