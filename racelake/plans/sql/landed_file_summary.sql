-- What the landed_file_summary job returns, stated in portable SQL over the raw tables.
SELECT source_file, min(landed_at) AT TIME ZONE 'UTC' AS landed_at, count(*) AS rows, count(DISTINCT event_name) AS events,
       min(year_of_event) AS min_year, max(year_of_event) AS max_year
FROM raw GROUP BY source_file
