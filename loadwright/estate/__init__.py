"""Pre-migration analysis of ETL projects: packages, data flows and mapping sheets."""
