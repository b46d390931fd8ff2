"""DataFrame-to-DataFrame operators: ingest, typed tables, audits and reports."""
