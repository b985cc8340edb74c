-- uses: furthest_stages
SELECT pipeline_name, stage_order, stage_name, count(*) AS leads, avg(days_in_stage) AS mean_days,
       median(days_in_stage) AS median_days, max(days_in_stage) AS max_days,
       count(*) FILTER (days_in_stage > 30) AS stuck_30, avg(days_to_reach) AS mean_days_to_reach
FROM furthest_stages
GROUP BY ALL
