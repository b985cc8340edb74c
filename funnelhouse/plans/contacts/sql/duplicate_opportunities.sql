-- uses: current_deals, current_contacts
WITH deals AS (
    SELECT opportunity_id, contact_id, pipeline_id, if(is_reachable, lower(email), NULL) AS email,
           row_number() OVER (PARTITION BY contact_id ORDER BY created_at NULLS LAST, d.id) AS n
    FROM current_deals d JOIN current_contacts USING (contact_id)
)
SELECT opportunity_id, contact_id, n::INT AS opp_number, n > 1 AS is_duplicate, email,
       nullif(count(email) OVER (PARTITION BY email), 0) AS email_opportunities,
       nullif(count(email) OVER (PARTITION BY email, pipeline_id), 0) AS same_pipeline_opportunities
FROM deals
