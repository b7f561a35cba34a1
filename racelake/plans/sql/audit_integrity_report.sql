-- What the audit_integrity_report job returns, stated in portable SQL over the raw tables.
SELECT tbl, rows, unique_keys FROM (
SELECT 'dim_event' AS tbl, count(*) AS rows, count(DISTINCT event_id) AS unique_keys FROM dim_event
UNION ALL SELECT 'dim_athlete', count(*), (SELECT count(*) FROM (SELECT DISTINCT source_athlete_id, birth_key, gender_key, country_key FROM dim_athlete)) FROM dim_athlete
UNION ALL SELECT 'dim_country', count(*), count(DISTINCT country_code) FROM dim_country
)
UNION ALL
SELECT tbl, NULL::BIGINT AS rows, orphans AS unique_keys FROM (
SELECT 'orphan event' AS tbl, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_event e WHERE e.name_key = f.event_name)) AS orphans FROM fct f
UNION ALL SELECT 'orphan athlete', count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM dim_athlete a WHERE a.source_athlete_id IS NOT DISTINCT FROM f.source_athlete_id
      AND a.birth_key = f.athlete_year_of_birth AND a.gender_key = f.gender_key AND a.country_key = f.athlete_country)) FROM fct f
UNION ALL SELECT 'orphan country', count(*) FILTER (WHERE country_code IS NULL) FROM fct f
)
