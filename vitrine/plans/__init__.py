"""The jobs: warehouse marts, operational workflows, access control, data
quality and monitoring reports.

Each module has DataFrame-level functions (tables in, table out) and thin job
functions taking ``(spark, base)`` that read the tables under ``base`` and
call them.
"""
