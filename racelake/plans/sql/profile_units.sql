-- What the profile_units job returns, stated in portable SQL over the raw tables.
SELECT lower(regexp_replace(event_distancelength, '[0-9.]', '', 'g')) AS unit, count(*) AS count FROM raw GROUP BY unit
