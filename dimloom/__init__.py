"""dimloom: turn folders of delimited master-data extracts into clean dimension tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions plus a few jobs that
chain them:

* ``sources``    read the landing area (a folder of CSV extracts, or a table that
                 holds one row per landed file), vote each file's delimiter and
                 parse its records; read bronze tables with a stable row identity.
* ``functions``  column-name rules, space trimming and guarded casts, all built-in
                 Spark expressions.
* ``operators``  the required-column split, survivor selection per business key,
                 duplicate extraction, unions with type alignment, hierarchy walks,
                 connected components and approximate summaries.
* ``plans``      the jobs: bronze ingest, silver tables, quarantine, reports and
                 the daily refresh.
* ``streaming``  Structured Streaming forms of the ingest, quality and upsert jobs.

Nothing runs at import time and no session is created by the library.
"""

__all__ = ["spec"]
