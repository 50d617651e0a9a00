SELECT ts::DATE AS event_day, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM events GROUP BY ALL
