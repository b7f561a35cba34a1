-- What the profile_describe job returns, stated in portable SQL over the raw tables.
SELECT 'year_of_event' AS column_name, count(year_of_event) AS count, avg(year_of_event::DOUBLE) AS mean, stddev_samp(year_of_event::DOUBLE) AS stddev, min(year_of_event)::DOUBLE AS min, max(year_of_event)::DOUBLE AS max FROM raw
UNION ALL
SELECT 'event_number_of_finishers' AS column_name, count(event_number_of_finishers) AS count, avg(event_number_of_finishers::DOUBLE) AS mean, stddev_samp(event_number_of_finishers::DOUBLE) AS stddev, min(event_number_of_finishers)::DOUBLE AS min, max(event_number_of_finishers)::DOUBLE AS max FROM raw
UNION ALL
SELECT 'athlete_year_of_birth' AS column_name, count(athlete_year_of_birth) AS count, avg(athlete_year_of_birth::DOUBLE) AS mean, stddev_samp(athlete_year_of_birth::DOUBLE) AS stddev, min(athlete_year_of_birth)::DOUBLE AS min, max(athlete_year_of_birth)::DOUBLE AS max FROM raw
UNION ALL
SELECT 'source_athlete_id' AS column_name, count(source_athlete_id) AS count, avg(source_athlete_id::DOUBLE) AS mean, stddev_samp(source_athlete_id::DOUBLE) AS stddev, min(source_athlete_id)::DOUBLE AS min, max(source_athlete_id)::DOUBLE AS max FROM raw
