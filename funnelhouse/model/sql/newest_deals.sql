-- uses: current_deals
SELECT * FROM current_deals
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
