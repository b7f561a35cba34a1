-- What the profile_years job returns, stated in portable SQL over the raw tables.
SELECT year_of_event AS year, count(*) AS count FROM raw GROUP BY year_of_event
