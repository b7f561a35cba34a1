-- What the profile_event_lengths job returns, stated in portable SQL over the raw tables.
SELECT DISTINCT event_distancelength AS length_text FROM raw
