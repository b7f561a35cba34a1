-- What the gender_comparison job returns, stated in portable SQL over the raw tables.
SELECT a.athlete_gender, count(*) AS finishers, round(avg(f.performance_seconds::DOUBLE) / 3600.0, 2) AS avg_hours,
       round(avg(f.athlete_avg_speed_kmh), 2) AS avg_speed_kmh
FROM fct f JOIN dim_event e ON f.event_name = e.name_key
JOIN dim_athlete a ON a.source_athlete_id IS NOT DISTINCT FROM f.source_athlete_id AND a.birth_key = f.athlete_year_of_birth
     AND a.gender_key = f.gender_key AND a.country_key = f.athlete_country
WHERE e.event_type = 'distance' AND e.event_value = 50 AND e.event_unit = 'km' AND a.athlete_gender IN ('M', 'W')
GROUP BY a.athlete_gender
