-- uses: periods=month_and_prior, social_contacts, current_deals, current_submissions, daily_ad_rows
WITH deals AS (FROM current_deals SEMI JOIN social_contacts USING (contact_id)),
totals AS (
    SELECT tag,
           (SELECT count(*) FROM deals WHERE created_utc BETWEEN since AND until) AS opps_in_range,
           (SELECT count(DISTINCT opportunity_id) FROM deals
           JOIN current_submissions USING (contact_id)
            WHERE created_utc < since AND kind = 'form' AND sent_utc BETWEEN since AND until)
               AS returning_opps,
           (SELECT count(*) FROM social_contacts ANTI JOIN deals USING (contact_id)
            WHERE (date_added AT TIME ZONE 'UTC')::DATE BETWEEN since AND until) AS contacts_no_opp,
           (SELECT coalesce(sum(result_leads), 0)::BIGINT FROM daily_ad_rows
            WHERE report_date BETWEEN since AND until) AS ad_leads
    FROM periods
)
SELECT * EXCLUDE (ad_leads), opps_in_range + returning_opps + contacts_no_opp AS aligned_leads,
       ad_leads, aligned_leads / nullif(ad_leads, 0) AS match_rate
FROM totals
