-- What the country_code_conflicts job returns, stated in portable SQL over the raw tables.
SELECT country_code, count(*) AS rows, count(DISTINCT country_name) AS names, count(DISTINCT continent) AS continents
FROM country_codes GROUP BY country_code HAVING count(*) >= 2
