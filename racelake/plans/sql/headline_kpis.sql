-- What the headline_kpis job returns, stated in portable SQL over the raw tables.
SELECT (SELECT count(*) FROM fct) AS total_results, (SELECT count(*) FROM dim_athlete) AS unique_athletes,
       (SELECT count(*) FROM dim_event) AS unique_events, (SELECT count(DISTINCT country_code) FROM fct) AS countries_represented
