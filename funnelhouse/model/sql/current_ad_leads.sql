SELECT * FROM ad_leads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
