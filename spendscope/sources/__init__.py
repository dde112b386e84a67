"""Reading raw tables, parsing SQL dump text, and writing CSV and Parquet outputs."""
