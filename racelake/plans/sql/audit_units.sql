-- What the audit_units job returns, stated in portable SQL over the raw tables.
SELECT event_unit, count(*) AS count FROM clean GROUP BY event_unit
