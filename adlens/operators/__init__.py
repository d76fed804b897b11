"""Table-level jobs: deduplication and upserts, keyword tagging, extraction from stored
pages and responses, and reports."""
