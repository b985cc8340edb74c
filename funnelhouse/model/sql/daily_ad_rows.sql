-- uses: current_ad_rows, ad_actions
WITH by_type AS (
    SELECT seq, type, is_lead, arg_max(value, n) AS value, min(n) AS n FROM ad_actions GROUP BY ALL
), results AS (
    SELECT * FROM by_type
    WHERE value > 0 AND (type = 'lead' OR starts_with(type, 'offsite_conversion.'))
    QUALIFY row_number() OVER (
        PARTITION BY seq
        ORDER BY type <> 'lead', type <> 'offsite_conversion.fb_pixel_lead', value DESC, n) = 1
)
SELECT a.*, date_start AS report_date,
       (SELECT coalesce(sum(value), 0) FROM ad_actions x WHERE x.seq = a.seq AND x.is_lead)::BIGINT
           AS total_leads,
       r.type AS result_event, coalesce(r.value, 0) AS result_count,
       if(r.is_lead, r.value, 0) AS result_leads
FROM current_ad_rows a
LEFT JOIN results r USING (seq)
WHERE grain = 'day'
