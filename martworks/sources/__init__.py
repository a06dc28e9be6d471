"""Raw data sources: Parquet tables, CSV feeds, landing directories, run logs and databases."""
