"""Sales dashboard analytics and dashboard-registry maintenance on Spark DataFrames.

Sub-packages:

* ``sources``   - declared table schemas, alias-resolved table reads, whole-text and
                  manifest ingest, CSV export.
* ``functions`` - Column-level building blocks (key parsing, exact revenue, months,
                  display formatting, text clean-up, preview titles).
* ``operators`` - DataFrame -> DataFrame jobs: sales figures, data-quality reports,
                  registry publishing and replay.
* ``plans``     - multi-step jobs that write their results (dashboard refresh, curated
                  fact table, registry snapshots).
* ``streaming`` - Structured Streaming versions of the live figures, the line ingest
                  and the registry publisher.
"""

__version__ = "0.1.0"
