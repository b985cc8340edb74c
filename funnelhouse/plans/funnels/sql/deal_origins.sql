-- The report month's new deals with the pipeline and stage they began in.
-- uses: current_deals, load_stage_events
SELECT d.*, coalesce(e.pipeline_name, d.pipeline_name) AS origin_pipeline,
       coalesce(e.new_stage, d.stage_name) AS origin_stage
FROM current_deals d
LEFT JOIN load_stage_events e ON e.opportunity_id = d.id AND e.pipeline_name IS NOT NULL
WHERE stage_order IS NOT NULL AND created_local BETWEEN '2026-07-01' AND '2026-07-31'
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY changed_at NULLS LAST, event_id) = 1
