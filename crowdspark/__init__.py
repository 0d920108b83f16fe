"""crowdspark: the data work of a crowdfunding platform as Spark jobs.

Validated loading of raw batches into the platform tables, the platform's
questions, maintenance jobs and streaming ingestion.  Runnable jobs taking
``(spark, raw_dir)`` live in :mod:`crowdspark.plans.jobs`; the operators they
are built from, which take and return DataFrames, live in
:mod:`crowdspark.operators`.
"""
