-- Aliquots and volume per disease database, processing type and exact status.
SELECT disease_db, processing_type, status, CAST(count(*) AS BIGINT) AS n_aliquots, sum(volume_ml) AS volume_ml
FROM aliquot_rows GROUP BY disease_db, processing_type, status
