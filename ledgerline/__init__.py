"""ledgerline: membership, shop and case-count data jobs written as Spark DataFrame plans.

Subpackages:

* ``sources``   - readers and writers for the landed files and stored tables.
* ``functions`` - column expressions (name cleaning, date parsing, validation rules).
* ``operators`` - DataFrame -> DataFrame building blocks (applications, commerce
  analytics, constraints, series, features, classifiers).
* ``plans``     - whole jobs that read, compute and write (the hourly application
  run, the constraint audit, the car model job, the case-count load).
* ``streaming`` - Structured Streaming jobs (incremental ingest, running totals).
"""

__version__ = "0.1.0"
