"""Credit-domain jobs: cleaning, feature blocks, assembly, scoring, monitoring and drift.

Functions named after a job take ``(spark, base)`` where ``base`` is the
folder holding the source tables; the other functions are pure
``DataFrame -> DataFrame`` transformations that the jobs compose.
"""
