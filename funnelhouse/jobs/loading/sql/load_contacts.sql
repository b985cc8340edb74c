-- uses: current_contacts, custom_values
WITH topics AS (
    SELECT *, [t FOR t IN ['utm_source', 'utm_medium', 'utm_campaign', 'visa']
               IF contains(key, t)][1] AS topic
    FROM custom_values
), custom AS (
    SELECT contact_id,
           arg_max(value, n) FILTER (topic = 'utm_medium') AS medium,
           arg_max(value, n) FILTER (topic = 'utm_campaign') AS campaign,
           arg_max(value, n) FILTER (topic = 'visa') AS visa
    FROM topics GROUP BY contact_id
), touched AS (
    SELECT *, attributions[1] AS a, attributions[-1] AS z,
           if(lower(medium) IN ('organic', 'gbp', 'gmb'), medium, NULL) AS organic
    FROM current_contacts LEFT JOIN custom USING (contact_id)
)
SELECT contact_id, email, phone, city, date_added,
       coalesce(nullif(a.utm_session_source, ''), nullif(a.source, '')) AS first_source,
       coalesce(nullif(z.utm_session_source, ''), nullif(z.source, '')) AS latest_source,
       coalesce(organic, nullif(a.medium, ''), nullif(a.utm_medium, '')) AS first_medium,
       coalesce(organic, nullif(z.medium, ''), nullif(z.utm_medium, '')) AS latest_medium,
       coalesce(nullif(a.form_name, ''), nullif(a.form, '')) AS first_form,
       coalesce(nullif(z.form_name, ''), nullif(z.form, '')) AS latest_form,
       coalesce(nullif(z.utm_campaign, ''), nullif(a.utm_campaign, ''), nullif(z.campaign, ''),
                nullif(a.campaign, ''), campaign) AS attribution_campaign,
       visa AS visa_type
FROM touched
