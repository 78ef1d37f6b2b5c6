"""Raw table cleaning: type casting, date parsing and deduplication."""
