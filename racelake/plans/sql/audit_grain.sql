-- What the audit_grain job returns, stated in portable SQL over the raw tables.
SELECT 'dim_event' AS tbl, count(*) AS rows, count(DISTINCT event_id) AS unique_keys FROM dim_event
UNION ALL SELECT 'dim_athlete', count(*), (SELECT count(*) FROM (SELECT DISTINCT source_athlete_id, birth_key, gender_key, country_key FROM dim_athlete)) FROM dim_athlete
UNION ALL SELECT 'dim_country', count(*), count(DISTINCT country_code) FROM dim_country
