"""encore: recommenders from implicit-feedback listen logs, as Spark jobs.

Modules: ``sources`` (reading and writing logs and splits), ``operators``
(DataFrame building blocks), ``functions`` (Column expressions),
``plans`` (jobs of ``(spark, data_dir)``), ``streaming`` (Structured
Streaming jobs), ``session`` (session settings and lineage cuts).
"""
