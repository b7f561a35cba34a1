-- What the profile_performance_formats job returns, stated in portable SQL over the raw tables.
SELECT suffix, athlete_performance AS performance, count(*) AS rows FROM (
  SELECT 'km' AS suffix, athlete_performance FROM raw WHERE ends_with(event_distancelength, 'km')
  UNION ALL
  SELECT 'h' AS suffix, athlete_performance FROM raw WHERE ends_with(event_distancelength, 'h'))
WHERE athlete_performance IS NOT NULL GROUP BY suffix, athlete_performance
