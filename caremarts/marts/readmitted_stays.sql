SELECT * FROM readmission_risk WHERE is_30_day_readmission
