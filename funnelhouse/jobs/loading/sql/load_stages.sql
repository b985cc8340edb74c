SELECT id AS pipeline_id, (n - 1)::INT AS stage_order, coalesce(name, '') AS pipeline_name,
       CASE WHEN name IN ('L2C-Education', 'CLT-Admission') THEN 'admissions'
            WHEN name IN ('L2C-Visa', 'L2C-Skills', 'CLT-Visa') THEN 'visa'
            WHEN name = 'Accounts' THEN 'accounts'
            ELSE 'other' END AS pipeline_type,
       pipeline_type <> 'other' AS is_canonical,
       stage.id AS stage_id, coalesce(stage.name, '') AS stage_name,
       CASE WHEN regexp_matches(lower(stage_name), 'new lead|qualifier|pre sales') THEN 'lead'
            WHEN regexp_matches(lower(stage_name), 'book|appointment') THEN 'booking'
            WHEN regexp_matches(lower(stage_name), 'post consultation|^show$') THEN 'show'
            WHEN regexp_matches(lower(stage_name), 'initial re(q|ceived)') THEN 'initial_requested'
            WHEN regexp_matches(lower(stage_name), 'paid|payment') THEN 'paid'
            WHEN regexp_matches(lower(stage_name), 'coe|voe|^won$') THEN 'coe_voe'
            ELSE 'other' END AS funnel_step
FROM (SELECT id, name, unnest(stages) AS stage, generate_subscripts(stages, 1) AS n
      FROM crm_catalog WHERE kind = 'pipeline')
