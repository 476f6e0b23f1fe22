WITH free AS (
    SELECT DISTINCT box, position, pid, disease_db, processing_type
    FROM aliquot_rows
    WHERE (status IS NULL OR NOT contains(status, 'Not Available')) AND pid IS NOT NULL
), latest AS (
    SELECT CAST(pid AS BIGINT) AS pid, stage
    FROM extract_d
    QUALIFY row_number() OVER (PARTITION BY CAST(pid AS BIGINT) ORDER BY CAST(dx_seq AS BIGINT) DESC) = 1
), known AS (
    SELECT f.*, p.sex, l.stage
    FROM free f LEFT JOIN extract_p p ON CAST(p.pid AS BIGINT) = f.pid LEFT JOIN latest l ON l.pid = f.pid
)
SELECT concat_ws(', ',
           CASE WHEN grouping(disease_db) = 0 THEN 'disease_db' END,
           CASE WHEN grouping(processing_type) = 0 THEN 'processing_type' END,
           CASE WHEN grouping(sex) = 0 THEN 'sex' END,
           CASE WHEN grouping(stage) = 0 THEN 'stage' END) AS grouped_by,
       disease_db, processing_type, sex, stage, count(DISTINCT pid) AS n_patients, count(*) AS n_aliquots
FROM known
GROUP BY CUBE (disease_db, processing_type, sex, stage)
