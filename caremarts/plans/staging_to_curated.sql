SELECT 'encounters' AS metric, count(*) AS row_count FROM stays
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'readmission_risk', count(*) FROM readmission_risk
UNION ALL SELECT 'flagged_readmissions', count(*) FROM readmitted_stays
UNION ALL SELECT 'claims_cost_summary', count(*) FROM claims_cost_summary
UNION ALL SELECT 'los_by_diagnosis', count(*) FROM los_by_diagnosis
