-- uses: month_leads, current_deals
SELECT contact_id, pipeline_name, stage_order, stage_name,
       (updated_utc - created_utc)::INT AS days_to_reach,
       (DATE '2026-08-05' - updated_utc)::INT AS days_in_stage
FROM current_deals SEMI JOIN month_leads USING (contact_id)
WHERE stage_order IS NOT NULL AND pipeline_name IN ('L2C-Education', 'L2C-Visa', 'CLT-Admission')
QUALIFY row_number() OVER (
    PARTITION BY contact_id, pipeline_name
    ORDER BY stage_order DESC, updated_at DESC NULLS LAST, id DESC) = 1
