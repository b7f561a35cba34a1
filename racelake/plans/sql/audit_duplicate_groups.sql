-- What the audit_duplicate_groups job returns, stated in portable SQL over the raw tables.
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_groups, coalesce(sum(n), 0)::BIGINT AS total_rows,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE n > 1) / sum(n) END AS pct
FROM (SELECT count(*) AS n FROM clean
      GROUP BY source_athlete_id, athlete_year_of_birth, gender_key, athlete_country, event_name, event_dates)
