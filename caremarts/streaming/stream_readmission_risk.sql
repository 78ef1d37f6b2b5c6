SELECT * FROM readmission_risk
