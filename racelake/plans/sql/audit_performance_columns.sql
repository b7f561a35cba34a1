-- What the audit_performance_columns job returns, stated in portable SQL over the raw tables.
SELECT event_type, count(*) AS rows, count(performance_seconds) AS has_seconds, count(performance_km) AS has_km
FROM clean GROUP BY event_type
