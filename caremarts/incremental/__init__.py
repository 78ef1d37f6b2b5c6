"""Incremental updates for staged tables and marts."""
