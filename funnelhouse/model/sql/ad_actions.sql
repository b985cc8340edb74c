-- uses: current_ad_rows
SELECT seq, n, entry.action_type AS type, coalesce(try_cast(entry.value AS BIGINT), 0) AS value,
       type IN ('lead', 'offsite_conversion.fb_pixel_lead', 'offsite_conversion.fb_pixel_custom')
           AS is_lead
FROM (SELECT seq, unnest(actions) AS entry, generate_subscripts(actions, 1) AS n
      FROM current_ad_rows)
