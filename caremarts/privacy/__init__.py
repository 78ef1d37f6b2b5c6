"""Pseudonymized releases and retention purges of personal data."""
