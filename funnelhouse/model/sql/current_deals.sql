WITH stages AS (
    SELECT id AS pipeline_id, unnest(stages) AS stage, generate_subscripts(stages, 1) - 1 AS n
    FROM crm_catalog WHERE kind = 'pipeline'
)
SELECT o.*, o.id AS opportunity_id, p.name AS pipeline_name, s.stage.name AS stage_name,
       s.n::INT AS stage_order,
       (created_at AT TIME ZONE 'UTC')::DATE AS created_utc,
       (created_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS created_local,
       (updated_at AT TIME ZONE 'UTC')::DATE AS updated_utc,
       (updated_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS updated_local,
       p.name IN ('L2C-Education', 'CLT-Admission') AND s.stage.name = 'COE Received' AS is_enrolled
FROM crm_opportunities o
LEFT JOIN crm_catalog p ON p.kind = 'pipeline' AND p.id = o.pipeline_id
LEFT JOIN stages s ON s.pipeline_id = o.pipeline_id AND s.stage.id = o.stage_id
WHERE o.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY seq DESC, s.n) = 1
