-- uses: web_figures
SELECT dimension_name,
       row_number() OVER (
           PARTITION BY dimension_name
           ORDER BY sum(click_count) DESC, sum(w.impressions) DESC, dimension_value)::INT AS rank,
       dimension_value, sum(click_count)::BIGINT AS clicks,
       sum(w.impressions)::BIGINT AS impressions,
       sum(w.avg_position * w.impressions) / nullif(sum(w.impressions), 0) AS avg_position
FROM web_figures w
WHERE in_month AND report = 'search' AND dimension_name IN ('query', 'page')
GROUP BY dimension_name, dimension_value
QUALIFY rank <= 40
