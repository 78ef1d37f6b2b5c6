SELECT count(*) AS total_stays, count(*) FILTER (is_30_day_readmission) AS flagged_stays
FROM readmission_risk
