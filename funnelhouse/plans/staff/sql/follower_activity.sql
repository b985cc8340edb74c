-- uses: worked_deals
SELECT user_id, count(*) AS total_opps, count(*) FILTER (stage LIKE 'new lead%') AS new_leads,
       count(*) FILTER (stage LIKE 'pre sales (1)%') AS presales_1,
       count(*) FILTER (stage LIKE 'pre sales (2)%') AS presales_2,
       count(*) FILTER (stage LIKE 'booking link%') AS link_shared,
       count(*) FILTER (stage LIKE 'post consultation%') AS post_consultation,
       count(*) FILTER (stage LIKE 'no show%') AS no_show,
       count(*) FILTER (state = 'lost') AS lost, count(*) FILTER (state = 'open') AS open_opps
FROM (
    SELECT user_id, TIMESTAMPTZ '2026-08-01 00:00:00+10' AS cutoff,
           if(last_stage_change_at >= cutoff, NULL, lower(stage_name)) AS stage,
           if(last_status_change_at >= cutoff, NULL, lower(status)) AS state
    FROM worked_deals
)
GROUP BY user_id
