SELECT regexp_replace(regexp_replace(split_part(error_text, chr(10), 1), '''[^'']*''', '?', 'g'),
                      '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') || left(error_text, 0) AS signature,
       count(*) AS failures, count(DISTINCT transform_name) AS transforms,
       min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM (SELECT DISTINCT * FROM transform_runs) WHERE status = 'failed' GROUP BY ALL
