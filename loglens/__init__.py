"""loglens: Spark jobs for analysing crawler and API-client logs.

Raw log lines become a typed record table; the records are then counted,
ranked, indexed by client and joined to a repository catalog, all with
Spark's built-in DataFrame functions so the work runs inside the JVM and
scales with the cluster.

Subpackages:

* ``sources``   - readers for the raw tables and for plain log / CSV files
* ``functions`` - column expressions: line layout, repository, access key
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read a folder of tables
* ``streaming`` - Structured Streaming versions of ingest and counters
"""

__version__ = "0.1.0"
