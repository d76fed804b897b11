"""End-to-end jobs that chain the operators: enrichment and refresh of the processed
table, ingest of stored pages and responses, landing files and replays."""
