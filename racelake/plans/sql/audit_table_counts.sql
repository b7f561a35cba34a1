-- What the audit_table_counts job returns, stated in portable SQL over the raw tables.
SELECT 'dim_country' AS tbl, count(*) AS n FROM dim_country
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_event', count(*) FROM dim_event
UNION ALL SELECT 'dim_athlete', count(*) FROM dim_athlete
UNION ALL SELECT 'fct_results', count(*) FROM fct
