"""Readers and writers for raw tables, CSV, catalog zones, versioned tables and scratch space."""
