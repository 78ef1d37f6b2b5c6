"""Data quality: validation rules, referential integrity, profiling and reconciliation."""
