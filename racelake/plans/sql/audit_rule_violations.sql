-- What the audit_rule_violations job returns, stated in portable SQL over the raw tables.
SELECT 'clean' AS "table", 'stage_race' AS rule, count(*) FILTER (WHERE regexp_matches(lower(event_name), 'etappe|etape|étape|\bstage\s+[0-9]')) AS violations FROM clean
UNION ALL
SELECT 'clean' AS "table", 'placeholder_country' AS rule, count(*) FILTER (WHERE athlete_country = 'XXX') AS violations FROM clean
UNION ALL
SELECT 'clean' AS "table", 'null_birth_year' AS rule, count(*) FILTER (WHERE athlete_year_of_birth IS NULL) AS violations FROM clean
UNION ALL
SELECT 'clean' AS "table", 'zero_speed' AS rule, count(*) FILTER (WHERE athlete_avg_speed_kmh = 0) AS violations FROM clean
UNION ALL
SELECT 'parsed' AS "table", 'stage_race' AS rule, count(*) FILTER (WHERE regexp_matches(lower(event_name), 'etappe|etape|étape|\bstage\s+[0-9]')) AS violations FROM parsed
UNION ALL
SELECT 'parsed' AS "table", 'placeholder_country' AS rule, count(*) FILTER (WHERE country_u = 'XXX') AS violations FROM parsed
UNION ALL
SELECT 'parsed' AS "table", 'null_birth_year' AS rule, count(*) FILTER (WHERE athlete_year_of_birth IS NULL) AS violations FROM parsed
UNION ALL
SELECT 'parsed' AS "table", 'zero_speed' AS rule, count(*) FILTER (WHERE athlete_avg_speed_kmh = 0) AS violations FROM parsed
