-- Roster lines numbered from 0 with first and last name split at the first space.
WITH lines AS (
  SELECT roster_id, CAST(generate_subscripts(string_split(names_raw, chr(10)), 1) - 1 AS BIGINT) AS line_no,
         unnest(string_split(names_raw, chr(10))) AS line
  FROM rosters
)
SELECT roster_id, line_no, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS first_name, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END AS last_name
FROM lines
