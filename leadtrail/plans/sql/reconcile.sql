WITH stages AS $stage_dates, daily AS $fact_marketing_daily, kpis AS $funnel_kpis_daily,
both_sides (metric, from_raw, from_mart) AS (
    VALUES
    ('customers', (SELECT count(DISTINCT customer_id) FROM raw_customers)::DECIMAL(38, 9),
                  (SELECT count(*) FROM $fact_funnel_customer)::DECIMAL(38, 9)),
    ('impressions', (SELECT count(*) FROM raw_marketing_events WHERE event_type = 'impression'),
                    (SELECT sum(impressions)::BIGINT FROM daily)),
    ('clicks', (SELECT count(*) FROM raw_marketing_events WHERE event_type = 'click'),
               (SELECT sum(clicks)::BIGINT FROM daily)),
    ('lead_events', (SELECT count(*) FROM raw_marketing_events WHERE event_type = 'lead'),
                    (SELECT sum(leads)::BIGINT FROM daily)),
    ('cost', (SELECT sum(cost) FROM raw_marketing_events), (SELECT sum(cost) FROM daily)),
    ('leads', (SELECT count(*) FROM $first_lead), (SELECT sum(leads)::BIGINT FROM kpis)),
    ('accounts_opened', (SELECT count(account_opened) FROM stages),
                        (SELECT sum(accounts_opened)::BIGINT FROM kpis)),
    ('cards_opened', (SELECT count(card_opened) FROM stages),
                     (SELECT sum(cards_opened)::BIGINT FROM kpis)),
    ('loans_applied', (SELECT count(loan_applied) FROM stages),
                      (SELECT sum(loans_applied)::BIGINT FROM kpis)),
    ('loans_approved', (SELECT count(loan_approved) FROM stages),
                       (SELECT sum(loans_approved)::BIGINT FROM kpis)),
    ('mortgages_applied', (SELECT count(mortgage_applied) FROM stages),
                          (SELECT sum(mortgages_applied)::BIGINT FROM kpis)),
    ('mortgages_approved', (SELECT count(mortgage_approved) FROM stages),
                           (SELECT sum(mortgages_approved)::BIGINT FROM kpis))
)
SELECT metric, coalesce(from_raw, 0) AS raw_value, coalesce(from_mart, 0) AS mart_value,
       raw_value = mart_value AS ok
FROM both_sides
