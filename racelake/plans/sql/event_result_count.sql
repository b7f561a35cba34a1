-- What the event_result_count job returns, stated in portable SQL over the raw tables.
SELECT count(*) AS results FROM fct f JOIN dim_event e ON f.event_name = e.name_key
WHERE e.event_name = 'Grand Ridge Ultra (VHZ)'
