-- What the profile_top_countries job returns, stated in portable SQL over the raw tables.
SELECT athlete_country AS country, count(*) AS count FROM raw GROUP BY athlete_country ORDER BY count DESC LIMIT 20
