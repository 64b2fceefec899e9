"""A bank's card-fraud warehouse on Spark: nightly loads, fraud rules, audits, streams and models."""

__version__ = "0.1.0"
