"""Jobs: raw feeds in, finished tables out.

``tidemark.plans.context.Feeds`` builds the shared intermediate tables of one
data folder lazily; ``tidemark.plans.jobs`` holds one function per job, each
taking ``(spark, root)`` and returning a DataFrame; ``tidemark.plans.reports``
assembles the report tables.
"""
