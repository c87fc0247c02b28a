"""vitrine: a Spark-native catalogue of online shop profiles.

The library turns landed web-search results and scraped profile payloads into a
clean, historical profile catalogue, and keeps an operational profile store
(keywords, review status, scrape history, user permissions) in step with it.
Every job is a DataFrame-to-DataFrame function built from Spark SQL functions,
so Catalyst plans it and it scales with the cluster.

Layout:

- ``sources``    declared schemas, readers and writers for landed data and tables
- ``functions``  column expressions: JSON payloads, URL rules, hash keys, casts
- ``operators``  table-level building blocks: latest-per-key, keyed changes,
                 type-2 history, id allocation, quality checks, policies,
                 sketches, graph components, similarity search
- ``plans``      the jobs themselves: warehouse marts, operational workflows,
                 access control, data quality and monitoring reports
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
