-- Confirmed metastases and their patients per disease and site in lower case.
SELECT CASE feed WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal' WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS disease,
       lower(met_site) AS site, count(*) AS n_metastases, count(DISTINCT pid) AS n_patients
FROM metastases_rows WHERE confirmed = 'Y' GROUP BY ALL
