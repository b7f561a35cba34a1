-- What the profile_ages job returns, stated in portable SQL over the raw tables.
SELECT age, count(*) AS count FROM (SELECT (year_of_event - athlete_year_of_birth)::DOUBLE AS age FROM raw)
WHERE age BETWEEN 15 AND 100 GROUP BY age
