-- uses: periods=report_month, period_attribution, roster
WITH deals AS (
    SELECT contact_id, booked, showed, source_group AS source,
           coalesce(met.consultant_id,
                    if(d.stage_name ILIKE '%appointment booked%', owner.consultant_id, NULL))
               AS consultant
    FROM period_attribution
    JOIN current_deals d USING (contact_id)
    LEFT JOIN roster met ON met.member_id = calendar_id
    LEFT JOIN roster owner ON owner.member_id = assigned_to
    WHERE is_created AND is_real AND stage_order IS NOT NULL
      AND d.pipeline_name IN ('L2C-Education', 'L2C-Visa', 'CLT-Admission', 'CLT-Visa')
)
SELECT section, coalesce(label, 'Total') AS label, count(DISTINCT contact_id) AS contacts,
       count(*) AS opportunities, opportunities - contacts AS duplicates,
       count(DISTINCT contact_id) FILTER (booked) AS booked,
       count(DISTINCT contact_id) FILTER (showed) AS showed
FROM deals UNPIVOT (label FOR section IN (source, consultant))
GROUP BY section, ROLLUP (label)
