"""Clinical reports: occupancy, patient timelines, outcomes and conditions."""
