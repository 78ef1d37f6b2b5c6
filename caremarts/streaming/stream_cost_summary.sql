SELECT * FROM claims_cost_summary
