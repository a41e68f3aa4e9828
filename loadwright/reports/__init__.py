"""Read-only checks and summaries of warehouse tables, each called as `report(spark, data_dir)`."""
