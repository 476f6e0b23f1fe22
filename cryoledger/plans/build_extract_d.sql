-- Extract d with every column cast to the type its data dictionary declares.
SELECT CAST(pid AS BIGINT) AS pid,
       CAST(dx_seq AS BIGINT) AS dx_seq,
       CAST(dx_date AS TIMESTAMP) AS dx_date,
       CAST(primary_site AS VARCHAR) AS primary_site,
       CAST(stage AS VARCHAR) AS stage,
       CAST(gleason AS BIGINT) AS gleason
FROM extract_d
