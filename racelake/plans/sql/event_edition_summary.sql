-- What the event_edition_summary job returns, stated in portable SQL over the raw tables.
SELECT event_id, year_of_event, min(event_name) AS event_name, count(*) AS results,
       min(performance_seconds)::DOUBLE / 3600.0 AS fastest_hours,
       avg(performance_seconds::DOUBLE) / 3600.0 AS avg_hours,
       max(performance_km) AS longest_km, avg(performance_km) AS avg_km
FROM clean GROUP BY event_id, year_of_event
