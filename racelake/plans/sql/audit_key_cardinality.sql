-- What the audit_key_cardinality job returns, stated in portable SQL over the raw tables.
SELECT
  (SELECT count(*) FROM (SELECT DISTINCT event_name FROM clean)) AS event_names,
  (SELECT count(*) FROM (SELECT DISTINCT event_id FROM clean)) AS event_ids,
  (SELECT count(*) FROM (SELECT DISTINCT source_athlete_id, athlete_year_of_birth, gender_key, athlete_country FROM clean)) AS athlete_ids,
  (SELECT count(*) FROM (SELECT DISTINCT event_name, source_athlete_id, athlete_year_of_birth, gender_key, athlete_country,
                                         athlete_performance, event_dates FROM clean)) AS result_ids,
  (SELECT count(*) FROM clean) AS rows
