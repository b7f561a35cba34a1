-- What the profile_distinct_events job returns, stated in portable SQL over the raw tables.
SELECT count(DISTINCT event_name) AS unique_events FROM raw
