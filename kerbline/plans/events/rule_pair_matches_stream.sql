WITH usable AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS turn
    FROM (SELECT DISTINCT event_id, ts, user_id, event_type FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), rules (rule_id, first_type, second_type) AS (
    VALUES (1, 'view', 'purchase'), (2, 'click', 'click')
)
SELECT rule_id, one.user_id, one.event_id AS first_event_id,
       arg_min(two.event_id, two.turn) AS second_event_id
FROM rules
JOIN usable AS one ON one.event_type = first_type
JOIN usable AS two
  ON two.event_type = second_type AND two.user_id = one.user_id AND two.turn > one.turn
GROUP BY rule_id, one.user_id, one.event_id, one.turn
