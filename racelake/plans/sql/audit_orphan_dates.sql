-- What the audit_orphan_dates job returns, stated in portable SQL over the raw tables.
SELECT null_date_id, outside_calendar, null_date_id + outside_calendar AS orphans FROM (
  SELECT count(*) FILTER (WHERE f.date_id IS NULL) AS null_date_id,
         count(*) FILTER (WHERE f.date_id IS NOT NULL AND d.date_id IS NULL) AS outside_calendar
  FROM fct f LEFT JOIN dim_date d ON f.date_id = d.date_id)
