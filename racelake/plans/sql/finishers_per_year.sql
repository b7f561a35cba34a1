-- What the finishers_per_year job returns, stated in portable SQL over the raw tables.
SELECT d.year, count(*) AS finishers FROM fct f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year
