"""zonemart: hour-by-zone city mobility marts on Spark.

The package turns raw taxi trip records, service complaints, a zone lookup and
hourly weather into silver and gold feature tables, checks their quality,
trains gradient-boosted models of trip demand and complaint volume, and scores
every zone-hour for demand, safety and risk-adjusted revenue.

Layout:
    functions/  column expressions (hour buckets, calendar flags, keyword match)
    sources/    scans, landing jobs, JSON/array ingestion, sinks, keyed tables
    operators/  DataFrame -> DataFrame building blocks (filters, aggregates,
                joins, windows, scores, splits, quality checks)
    ml/         MLlib model fitting, evaluation, scoring and persistence
    plans/      named jobs over the input tables, one function per job
    streaming/  Structured Streaming versions of the maintained tables
"""

__version__ = "0.1.0"
