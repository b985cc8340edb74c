-- uses: headline_leads
WITH largest AS (
    SELECT lead_source FROM headline_leads GROUP BY ALL ORDER BY count(*) DESC, lead_source LIMIT 6
)
SELECT lead_date, if(lead_source IN (FROM largest), lead_source, 'Others') AS source,
       count(*) AS leads
FROM headline_leads
GROUP BY ALL
