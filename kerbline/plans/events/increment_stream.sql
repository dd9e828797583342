SELECT event_id AS value_in,
       if(event_id = 9223372036854775807, -event_id - 1, event_id + 1) AS value_out
FROM events
