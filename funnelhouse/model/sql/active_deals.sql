-- Each contact's last updated deal among those with a known stage.
-- uses: current_deals
SELECT * FROM current_deals
WHERE stage_order IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
