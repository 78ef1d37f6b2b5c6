"""Inbound and outbound feeds: CSV ingestion, exports, late-arriving data, extracts and samples."""
