-- What the event_length_changes job returns, stated in portable SQL over the raw tables.
SELECT event_id, min(event_name) AS event_name, count(DISTINCT {'v': event_value, 'u': event_unit}) AS lengths,
       min(event_value) AS min_value, max(event_value) AS max_value,
       min(year_of_event) AS first_year, max(year_of_event) AS last_year
FROM clean GROUP BY event_id HAVING count(DISTINCT {'v': event_value, 'u': event_unit}) >= 2
