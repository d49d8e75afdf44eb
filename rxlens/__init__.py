"""rxlens: medication-safety analytics on electronic health-record extracts, built on Spark.

The package loads raw, all-text health-record extracts into typed tables, checks keys and
constraints, profiles the raw data, scores its quality, and runs three medication-safety
analyses: treatment gaps between refills, hospital visits that coincide with many active
medications, and overlapping prescriptions of interacting drug classes.

Every operator is a function from DataFrames to a lazy DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and plans the shuffles.
Rules and thresholds are data, passed as parameters with documented defaults.

Layout:

- ``rxlens.functions``: column-level helpers (missing-value tokens, strict parsing, text formats).
- ``rxlens.sources``: table specs, extract scans, file-order surrogate ids, typed loaders, CSV input.
- ``rxlens.operators``: generic, skew-aware building blocks (ordered lag, interval joins,
  constraint and profiling passes, ranked top-k).
- ``rxlens.plans``: the medication-safety analyses, quality checks, summaries and the refresh job.
- ``rxlens.jobs``: one entry point per named job, each taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
