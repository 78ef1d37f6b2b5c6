"""Full refreshes of the staging and curated zones."""
