WITH purchases AS (SELECT user_id, ts, max(event_id) AS event_id FROM events WHERE event_type = 'purchase' GROUP BY ALL)
SELECT e.event_id, e.user_id, e.ts, p.event_id AS purchase_id, p.ts AS purchase_ts
FROM events e ASOF LEFT JOIN purchases p ON e.user_id = p.user_id AND e.ts > p.ts
