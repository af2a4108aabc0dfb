"""DataFrame-to-DataFrame operators: ingest, enrichment, identity resolution, features, model, reports."""
