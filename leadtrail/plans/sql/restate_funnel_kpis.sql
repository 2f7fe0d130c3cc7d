WITH marketing_now AS $all_marketing, products_now AS $all_products, versions AS (
    SELECT *, -1 AS direction FROM $funnel_kpis_daily
    UNION ALL
    FROM (
        WITH raw_marketing_events AS (FROM marketing_now), raw_product_events AS (FROM products_now)
        SELECT *, 1 FROM $funnel_kpis_daily
    )
), differences AS (
    SELECT date_id, campaign_id, channel_id,
           CASE sum(direction) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'update' END
               AS "action",
           sum(direction * COLUMNS('leads|s_opened|s_applied|s_approved'))::BIGINT
    FROM versions GROUP BY ALL
)
FROM differences
WHERE [leads, accounts_opened, cards_opened, loans_applied, loans_approved, mortgages_applied,
       mortgages_approved] <> [0, 0, 0, 0, 0, 0, 0]
