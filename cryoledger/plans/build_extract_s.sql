-- Extract s with every column cast to the type its data dictionary declares.
SELECT CAST(pid AS BIGINT) AS pid,
       CAST(spid AS VARCHAR) AS spid,
       CAST(specimen_type AS VARCHAR) AS specimen_type,
       CAST(collected_at AS TIMESTAMP) AS collected_at,
       CAST(volume_ml AS DOUBLE) AS volume_ml,
       CAST(tissue_site AS VARCHAR) AS tissue_site,
       CAST(frozen AS BOOLEAN) AS frozen
FROM extract_s
