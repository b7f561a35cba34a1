-- What the finish_time_by_distance job returns, stated in portable SQL over the raw tables.
SELECT e.event_value AS distance, e.event_unit, count(*) AS finishers,
       round(avg(f.performance_seconds::DOUBLE) / 3600.0, 2) AS avg_hours,
       ((min(f.performance_seconds) + 18) // 36) / 100.0::DOUBLE AS fastest_hours
FROM fct f JOIN dim_event e ON f.event_name = e.name_key
WHERE e.event_type = 'distance' AND e.event_value IN (50, 100)
GROUP BY e.event_value, e.event_unit
