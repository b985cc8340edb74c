-- uses: periods=month_and_prior, period_headlines
SELECT grain, date_trunc(grain, day)::DATE AS bucket_start, tag, count(*) AS booked,
       count(*) FILTER (showed) AS showed
FROM (SELECT tag, showed, booked_date + if(tag = 'prior', 31, 0) AS day,
             unnest(['day', 'week', 'month']) AS grain
      FROM period_headlines WHERE booked)
WHERE day BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY ALL
