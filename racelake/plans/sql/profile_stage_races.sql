-- What the profile_stage_races job returns, stated in portable SQL over the raw tables.
SELECT DISTINCT event_name FROM raw WHERE event_name IS NOT NULL AND regexp_matches(lower(event_name), 'etappe|etape|étape|\bstage\s+[0-9]')
