-- The weekly campaign forecast without its band.
-- uses: daily_ad_rows
WITH weekly AS (
    SELECT campaign_id, date_trunc('week', report_date)::DATE AS week, sum(spend)::DOUBLE AS spend,
           sum(total_leads)::DOUBLE AS leads
    FROM daily_ad_rows WHERE campaign_id <> '' AND report_date <= '2026-08-02' GROUP BY ALL
), grid AS (
    SELECT campaign_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM weekly GROUP BY campaign_id
), series AS (
    SELECT campaign_id, week, week - DATE '2026-01-01' AS x, coalesce(spend, 0) AS spend,
           coalesce(leads, 0) AS leads
    FROM grid LEFT JOIN weekly USING (campaign_id, week)
), fits AS (
    SELECT campaign_id, metric, max(week) + unnest([7, 14, 21]) AS week_start,
           count(*)::INT AS points,
           regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM series UNPIVOT (y FOR metric IN (spend, leads)) GROUP BY campaign_id, metric
)
SELECT campaign_id, metric, week_start, points,
       greatest(intercept + slope * (week_start - DATE '2026-01-01'), 0) AS forecast
FROM fits
WHERE points >= 4
