-- What the audit_null_columns job returns, stated in portable SQL over the raw tables.
SELECT column_name, nulls FROM (
SELECT 'year_of_event' AS column_name, count(*) FILTER (WHERE year_of_event IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_dates' AS column_name, count(*) FILTER (WHERE event_dates IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_number_of_finishers' AS column_name, count(*) FILTER (WHERE event_number_of_finishers IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_country' AS column_name, count(*) FILTER (WHERE athlete_country IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_year_of_birth' AS column_name, count(*) FILTER (WHERE athlete_year_of_birth IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_gender' AS column_name, count(*) FILTER (WHERE athlete_gender IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_age_category' AS column_name, count(*) FILTER (WHERE athlete_age_category IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_value' AS column_name, count(*) FILTER (WHERE event_value IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_unit' AS column_name, count(*) FILTER (WHERE event_unit IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'performance_seconds' AS column_name, count(*) FILTER (WHERE performance_seconds IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'performance_km' AS column_name, count(*) FILTER (WHERE performance_km IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_avg_speed_kmh' AS column_name, count(*) FILTER (WHERE athlete_avg_speed_kmh IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'athlete_age' AS column_name, count(*) FILTER (WHERE athlete_age IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_start_date' AS column_name, count(*) FILTER (WHERE event_start_date IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS nulls FROM clean
) WHERE nulls > 0
