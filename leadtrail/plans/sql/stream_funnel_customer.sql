SELECT DISTINCT * FROM $fact_funnel_customer WHERE concat(*COLUMNS('date_id')) <> ''
