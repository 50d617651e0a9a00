WITH RECURSIVE {{log_events}}, declared AS (
    SELECT log_id, job_id, submitted_ms AS job_submitted_ms, (i ->> 'Stage ID')::BIGINT AS stage_id,
           try_cast(i -> 'Parent IDs' AS BIGINT[]) AS parents
    FROM (SELECT *, unnest(infos) AS i FROM job_starts) WHERE stage_id IS NOT NULL
), costs AS (
    SELECT log_id, job_id, stage_id,
           coalesce(sum(completed_ms - submitted_ms) FILTER (completed AND submitted_ms >= job_submitted_ms), 0) AS cost
    FROM (SELECT DISTINCT * EXCLUDE (parents) FROM declared) LEFT JOIN stage_events USING (log_id, stage_id)
    GROUP BY ALL
), dependencies AS (
    SELECT * FROM (SELECT log_id, job_id, stage_id AS child, unnest(parents) AS stage_id FROM declared)
    SEMI JOIN costs USING (log_id, job_id, stage_id)
), walks AS (
    SELECT * FROM costs
    ANTI JOIN (SELECT log_id, job_id, child AS stage_id FROM dependencies) USING (log_id, job_id, stage_id)
    UNION
    SELECT w.log_id, w.job_id, child, w.cost + c.cost FROM walks w JOIN dependencies USING (log_id, job_id, stage_id)
    JOIN costs c ON c.log_id = w.log_id AND c.job_id = w.job_id AND c.stage_id = child
)
SELECT log_id, job_id, stages, work_ms, max(cost)::BIGINT AS critical_ms,
       first(stage_id ORDER BY cost DESC, stage_id) AS last_stage_id
FROM walks JOIN (SELECT log_id, job_id, count(*) AS stages, sum(cost)::BIGINT AS work_ms FROM costs GROUP BY ALL)
USING (log_id, job_id) GROUP BY ALL
