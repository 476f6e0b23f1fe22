-- Extract v with every column cast to the type its data dictionary declares.
SELECT CAST(pid AS BIGINT) AS pid,
       CAST(vid AS VARCHAR) AS vid,
       CAST(visit_date AS TIMESTAMP) AS visit_date,
       CAST(visit_type AS VARCHAR) AS visit_type,
       CAST(weight_kg AS DOUBLE) AS weight_kg,
       CAST(smoker AS BOOLEAN) AS smoker,
       CAST(height_cm AS DOUBLE) AS height_cm
FROM extract_v
