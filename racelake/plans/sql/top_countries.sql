-- What the top_countries job returns, stated in portable SQL over the raw tables.
SELECT k.country_name, k.continent, count(*) AS finishers
FROM fct f JOIN dim_country k ON f.country_code = k.country_code
GROUP BY k.country_name, k.continent ORDER BY finishers DESC LIMIT 10
