-- What the profile_shape job returns, stated in portable SQL over the raw tables.
SELECT 'raw' AS "table", count(*) AS rows, 13 AS columns FROM raw
UNION ALL SELECT 'clean', count(*), 20 FROM clean
