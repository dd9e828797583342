WITH winners AS (
    SELECT * FROM customer_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, ts)
)
SELECT customer_id, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to,
       valid_to IS NULL AS is_current, update_id, customer_info
FROM winners
