-- What the audit_year_range job returns, stated in portable SQL over the raw tables.
SELECT min(year_of_event) AS min_year, max(year_of_event) AS max_year FROM clean
