"""PySpark staging pipelines, data marts and analytics for hospital stays, diagnoses and claims."""
