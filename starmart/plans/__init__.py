"""ETL pipelines: CSV files to staging, staging to the star schema, and incremental updates."""
