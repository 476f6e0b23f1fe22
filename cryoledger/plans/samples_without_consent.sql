-- Patients with aliquots and no tracker row that says Yes to the biobank.
WITH labels AS (
  SELECT DISTINCT pid, CASE consent_biobank WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 2 THEN 'Re-Approach' WHEN 3 THEN 'No_SeeComment'
         ELSE CASE WHEN consent_biobank = trunc(consent_biobank) THEN consent_biobank::BIGINT::VARCHAR ELSE consent_biobank::VARCHAR END END AS label
  FROM tracker_rows WHERE consent_biobank IS NOT NULL
),
aliquots AS (SELECT DISTINCT pid, box, position, collection_date FROM aliquot_rows WHERE pid IS NOT NULL)
SELECT pid, (SELECT string_agg(label, ', ' ORDER BY label) FROM labels l WHERE l.pid = a.pid) AS consents,
       count(*) AS n_aliquots, max(collection_date) AS last_collected
FROM aliquots a
WHERE pid NOT IN (SELECT pid FROM labels WHERE label = 'Yes' AND pid IS NOT NULL)
GROUP BY pid
