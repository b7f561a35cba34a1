-- What the profile_null_counts job returns, stated in portable SQL over the raw tables.
SELECT 'year_of_event' AS column_name, count(*) FILTER (WHERE year_of_event IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'event_dates' AS column_name, count(*) FILTER (WHERE event_dates IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'event_distancelength' AS column_name, count(*) FILTER (WHERE event_distancelength IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'event_number_of_finishers' AS column_name, count(*) FILTER (WHERE event_number_of_finishers IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_performance' AS column_name, count(*) FILTER (WHERE athlete_performance IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_club' AS column_name, count(*) FILTER (WHERE athlete_club IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_country' AS column_name, count(*) FILTER (WHERE athlete_country IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_year_of_birth' AS column_name, count(*) FILTER (WHERE athlete_year_of_birth IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_gender' AS column_name, count(*) FILTER (WHERE athlete_gender IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_age_category' AS column_name, count(*) FILTER (WHERE athlete_age_category IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'athlete_average_speed' AS column_name, count(*) FILTER (WHERE athlete_average_speed IS NULL) AS nulls FROM raw
UNION ALL
SELECT 'source_athlete_id' AS column_name, count(*) FILTER (WHERE source_athlete_id IS NULL) AS nulls FROM raw
