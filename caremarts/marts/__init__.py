"""Curated data marts: readmissions, costs, length of stay, and stay and patient fact tables."""
