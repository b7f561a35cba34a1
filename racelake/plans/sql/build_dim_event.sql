-- What the build_dim_event job returns, stated in portable SQL over the raw tables.
SELECT event_id, event_name, event_type, event_unit, event_value, number_of_finishers FROM dim_event
