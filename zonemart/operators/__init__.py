"""DataFrame-to-DataFrame building blocks: filters, aggregates, joins, windows, scores, quality checks, complaint versioning and sketches."""
