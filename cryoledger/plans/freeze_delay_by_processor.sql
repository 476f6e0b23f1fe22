-- Minutes from draw to freezing; an earlier freezing time is on the next day.
WITH aliquots AS (
  SELECT DISTINCT box, position, processing_type, processor,
         date_diff('minute', draw_time::TIME, freeze_time::TIME) AS minutes
  FROM aliquot_rows WHERE draw_time IS NOT NULL AND freeze_time IS NOT NULL
),
delays AS (SELECT *, CASE WHEN minutes < 0 THEN minutes + 1440 ELSE minutes END AS delay FROM aliquots)
SELECT processing_type, processor, count(*) AS n_aliquots, median(delay) AS median_minutes, max(delay) AS max_minutes
FROM delays GROUP BY ALL
