-- What the event_length_loose_parse job returns, stated in portable SQL over the raw tables.
SELECT length_text, event_unit, event_value,
       CASE WHEN event_unit IN ('km', 'mi') THEN 'distance' ELSE 'duration' END AS event_type
FROM (SELECT DISTINCT event_distancelength AS length_text,
             lower(regexp_replace(event_distancelength, '[0-9.\s]', '', 'g')) AS event_unit,
             TRY_CAST(NULLIF(regexp_extract(event_distancelength, '^([0-9.]+)', 1), '') AS DOUBLE) AS event_value
      FROM raw WHERE event_distancelength IS NOT NULL)
WHERE event_unit IN ('km', 'mi', 'h')
