-- Aliquot counts per seven keys over the whole inventory.
WITH identity AS (
  SELECT pid, mrn, first_name, last_name,
         CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
  FROM id_feeds
),
aliquots AS (
  SELECT a.pid, i.mrn, i.first_name, i.last_name, a.specimen_id, a.disease_db, a.collection_date,
         a.processing_type, a.volume_ml, a.draw_time, a.freeze_time, a.position, a.box, a.processor,
         a.comment, a.status
  FROM aliquot_rows a
  LEFT JOIN (SELECT pid, mrn, first_name, last_name FROM identity WHERE pid IS NOT NULL) i ON a.pid = i.pid
  WHERE a.pid IS NOT NULL
)
SELECT pid, mrn, first_name, last_name, specimen_id, collection_date, processing_type, CAST(count(*) AS BIGINT) AS aliquot_count
FROM aliquots WHERE pid IS NOT NULL AND mrn IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND specimen_id IS NOT NULL AND collection_date IS NOT NULL AND processing_type IS NOT NULL
GROUP BY pid, mrn, first_name, last_name, specimen_id, collection_date, processing_type
