"""ETL for eleven macroeconomic feeds, from raw documents to a single table with one row per month."""
