SELECT * FROM $funnel_kpis_daily
