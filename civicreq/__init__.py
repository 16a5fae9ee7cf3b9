"""civicreq: Spark-native cleaning, reporting and matrix jobs for city service requests.

The package is organised by role:

* ``functions``  - column expressions (timestamp parsing, ZIP ranges, category rules, missing tokens)
* ``sources``    - readers and writers for the raw export, cleaned tables, change feeds and matrix entries
* ``operators``  - DataFrame -> DataFrame building blocks (profiling, cleaning, reports, matrices, changes)
* ``plans``      - whole jobs over a folder of tables, each a function of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the cleaning, counting, change and matrix jobs
"""

__version__ = "0.1.0"
