-- Metastasis rows of all feeds, without the feed.
SELECT pid, met_site, met_date, laterality, confirmed FROM metastases_rows
