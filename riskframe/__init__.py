"""riskframe: credit-risk feature engineering, batch scoring and monitoring on Spark.

The package turns applicant, loan and payment tables into one model-ready
feature row per applicant, scores that table with a supplied classifier, and
reports on served decisions, request logs and feature drift.  Every step is a
lazy ``DataFrame -> DataFrame`` function so that Catalyst plans the whole job.

Layout
------
``functions``  column expressions (missing-value and division rules, row-wise statistics)
``operators``  generic relational building blocks (spec aggregates, windows, encoders, profiling)
``sources``    table scans and sinks
``plans``      the credit-domain jobs built from the operators
``streaming``  Structured Streaming versions of the request-log jobs
"""

__version__ = "0.1.0"
