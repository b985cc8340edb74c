-- The class of every source text that occurs.
SELECT source,
       CASE WHEN regexp_matches(lower(source), 'facebook|instagram|meta|ig_| fb|ig ')
           THEN 'meta_paid'
            WHEN regexp_matches(lower(source), 'google|seo|organic') THEN 'organic_seo'
            WHEN regexp_matches(lower(source), 'chat|bot') THEN 'chatbot'
            WHEN regexp_matches(lower(source), 'refer') THEN 'referral'
            WHEN regexp_matches(lower(source), 'form|contact us|website|homepage')
                THEN 'website_form'
            WHEN regexp_matches(lower(source), 'survey|quiz|calculator') THEN 'survey'
            ELSE 'other' END AS source_class
FROM (SELECT source FROM crm_contacts UNION SELECT source FROM crm_opportunities)
