-- What the profile_placeholder_country job returns, stated in portable SQL over the raw tables.
SELECT count(*) FILTER (WHERE athlete_country = 'XXX') AS rows FROM raw
