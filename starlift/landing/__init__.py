"""Drop folder ingestion: clean and stage files of any layout, then sync the star schema."""
