SELECT * EXCLUDE (diagnosis_id) FROM cost_mart_detail
