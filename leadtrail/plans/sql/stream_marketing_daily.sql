SELECT * FROM $fact_marketing_daily
