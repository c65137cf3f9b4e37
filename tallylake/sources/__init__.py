"""Source readers for the raw tables and for CSV and JSON files in the landing area."""
