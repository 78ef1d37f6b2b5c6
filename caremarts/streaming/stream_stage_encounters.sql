SELECT * FROM stage_encounters
