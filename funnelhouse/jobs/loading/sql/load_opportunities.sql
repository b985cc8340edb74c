-- uses: current_deals, source_classes
SELECT opportunity_id, contact_id, pipeline_name, stage_name, stage_order, status,
       coalesce(monetary_value, 0) AS monetary_value, source_class,
       CASE WHEN regexp_matches(lower(lost_reason),
                    'not eligible|not qualified|doesn''t qualify|no points|ineligible')
                THEN 'not_qualified'
            WHEN regexp_matches(lower(lost_reason),
                    'no response|unreachable|ghost|no answer|did not respond|not responding')
                THEN 'no_response'
            WHEN regexp_matches(lower(lost_reason), 'budget|too expensive|cost|afford|price')
                THEN 'budget'
            WHEN regexp_matches(lower(lost_reason), 'competitor|went elsewhere|other agent')
                THEN 'competitor'
            ELSE 'other' END AS loss_class,
       if(contact.country <> '', contact.country, d.country) AS country,
       if(contact.city <> '', contact.city, d.city) AS city, created_at, updated_at
FROM current_deals d
JOIN source_classes s ON s.source IS NOT DISTINCT FROM d.source
