-- What the profile_event_dates job returns, stated in portable SQL over the raw tables.
SELECT event_dates AS date_text, count(*) AS rows FROM raw GROUP BY event_dates
