-- All and available aliquots and available volume per patient and processing type.
SELECT pid, processing_type, CAST(count(*) AS BIGINT) AS n_all,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(status, 'Not Available'), false)) AS BIGINT) AS n_available,
       sum(CASE WHEN NOT coalesce(contains(status, 'Not Available'), false) THEN volume_ml END) AS volume_available
FROM aliquot_rows WHERE pid IS NOT NULL AND processing_type IS NOT NULL
GROUP BY pid, processing_type
