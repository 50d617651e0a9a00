WITH RECURSIVE {{log_events}}
SELECT * FROM settings
