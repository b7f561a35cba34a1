-- What the orphan_countries job returns, stated in portable SQL over the raw tables.
SELECT count(*) AS orphans FROM fct WHERE country_code IS NULL
