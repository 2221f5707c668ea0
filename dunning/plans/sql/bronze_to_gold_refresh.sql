-- The portfolio KPI row of a full refresh.
SELECT * FROM gold_kpis_globaux
