-- uses: current_ad_rows, ad_actions
WITH counts AS (
    SELECT seq,
           sum(value) FILTER (type = 'lead') AS form,
           sum(value) FILTER (type = 'offsite_conversion.fb_pixel_lead') AS pixel,
           sum(value) FILTER (type = 'offsite_conversion.fb_pixel_custom') AS custom,
           sum(value) FILTER (type = 'onsite_conversion.messaging_conversation_started_7d')
               AS chats,
           sum(value) FILTER (type = 'offsite_lead_add_20_s_calls') AS calls,
           arg_max(value, n) FILTER (type = 'video_view') AS views
    FROM ad_actions GROUP BY seq
), windows AS (
    SELECT *, [coalesce(list_sum([try_cast(e.value AS BIGINT) FOR e IN entries]), 0)::BIGINT
               FOR entries IN [video_thruplay, video_p50, video_p95]] AS plays
    FROM current_ad_rows WHERE grain = 'window'
)
SELECT account_id, campaign_id, date_start, date_stop, spend, reach,
       coalesce(form, 0)::BIGINT AS form_leads, coalesce(pixel, 0)::BIGINT AS pixel_leads,
       coalesce(custom, 0)::BIGINT AS pixel_custom, coalesce(chats, 0)::BIGINT AS messenger_leads,
       coalesce(calls, 0)::BIGINT AS call_leads,
       form_leads + pixel_leads + pixel_custom AS total_leads, coalesce(views, 0) AS video_3s,
       plays[1] AS video_thruplay, plays[2] AS video_p50, plays[3] AS video_p95,
       row_number() OVER (PARTITION BY account_id, campaign_id
                          ORDER BY date_stop DESC NULLS LAST, date_start DESC) = 1 AS is_latest
FROM windows LEFT JOIN counts USING (seq)
