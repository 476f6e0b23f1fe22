-- Extract p with every column cast to the type its data dictionary declares.
SELECT CAST(pid AS BIGINT) AS pid,
       CAST(sex AS VARCHAR) AS sex,
       CAST(birth_date AS TIMESTAMP) AS birth_date,
       CAST(vital_status AS VARCHAR) AS vital_status,
       CAST(deceased AS BOOLEAN) AS deceased,
       CAST(bmi AS DOUBLE) AS bmi
FROM extract_p
