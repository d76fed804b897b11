"""adlens: job-advertisement analytics as Spark DataFrame jobs.

The package turns stored crawl output (search API responses, HTML pages, listing sightings
and ad descriptions) into deduplicated listing tables, enriches them with keyword tags,
annualised pay and posting dates, and reports on skill demand, qualifications and salaries.

Subpackages:
    sources    reading raw tables and files, writing tables and exports
    functions  column expressions (text cleaning, salary, dates, HTML helpers)
    operators  table-level jobs (dedup, upserts, tagging, extraction, reports)
    plans      end-to-end jobs that chain operators over a folder of raw tables
    streaming  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
