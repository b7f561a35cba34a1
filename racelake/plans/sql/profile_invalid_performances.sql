-- What the profile_invalid_performances job returns, stated in portable SQL over the raw tables.
SELECT event_distancelength AS length_text, athlete_performance AS performance, count(*) AS rows FROM raw
WHERE ends_with(event_distancelength, 'km') AND athlete_performance IS NOT NULL
  AND NOT regexp_matches(athlete_performance, '^[0-9]{1,3}:[0-9]{2}:[0-9]{2}')
GROUP BY 1, 2
