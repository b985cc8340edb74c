-- Every deal's days since its last update, from which the exact quantiles follow.
-- uses: current_deals
SELECT pipeline_id, stage_order, stage_name, list(DATE '2026-08-05' - updated_local) AS ages
FROM current_deals
WHERE stage_order IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
