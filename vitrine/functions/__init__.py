"""Column expressions: JSON payloads, URL rules, hash keys, casts and permissions.

Everything here returns a ``Column`` built from Spark SQL functions, so the
expressions run inside the JVM and compose into any job.
"""
