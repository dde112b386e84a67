"""End-to-end queries over a folder of raw tables, and the jobs that write derived tables."""
