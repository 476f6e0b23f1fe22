-- Every open roster line against every enrolled name: equal, or one character more, less or other.
WITH lines AS (
WITH lines AS (
  SELECT roster_id, CAST(generate_subscripts(string_split(names_raw, chr(10)), 1) - 1 AS BIGINT) AS line_no,
         unnest(string_split(names_raw, chr(10))) AS line
  FROM rosters
)
SELECT roster_id, line_no, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS first_name, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END AS last_name
FROM lines
),
enrolled AS (SELECT * FROM tracker_rows WHERE pid IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL),
wanted AS (
  SELECT roster_id, line_no, trim(regexp_replace(lower(concat_ws(' ', first_name, last_name)), '[ \t\r]+', ' ', 'g')) AS a
  FROM lines l WHERE NOT EXISTS (SELECT 1 FROM enrolled e WHERE e.first_name = l.first_name AND e.last_name = l.last_name)
),
people AS (SELECT DISTINCT pid, trim(regexp_replace(lower(first_name || ' ' || last_name), '[ \t\r]+', ' ', 'g')) AS b FROM enrolled),
near AS (
  SELECT a, b FROM (SELECT DISTINCT a FROM wanted WHERE a <> '') JOIN (SELECT DISTINCT b FROM people) ON abs(length(a) - length(b)) <= 1
  WHERE a = b OR len(list_filter(range(1, greatest(length(a), length(b)) + 1), lambda i:
    substr(a, 1, i - 1) = substr(b, 1, i - 1)
    AND substr(a, i + (length(a) >= length(b))::INT) = substr(b, i + (length(b) >= length(a))::INT))) > 0
)
SELECT roster_id, line_no, pid, b AS name, (a <> b)::INT AS distance FROM wanted JOIN near USING (a) JOIN people USING (b)
