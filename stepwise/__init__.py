"""stepwise: declarative batch pipelines on Spark.

A pipeline names its input tables (sources), applies an ordered list of steps
(Select, Filter, Map, Reduce, Join, Merge) whose expressions are Spark SQL
strings, and names the tables to write (sinks).  Every output is one lazy
DataFrame plan, so Catalyst prunes columns, pushes filters into scans and picks
join strategies; nothing runs until a sink is written or the caller acts.

Subpackages:

* ``operators`` - the six step types as plain DataFrame functions.
* ``plans``     - running step lists, binding templates to files, and the
  Spark-side catalog of stored template definitions.
* ``sources``   - readers and writers for Spark's file formats, lossless CSV
  options, single-file export and CSV text stored in a column.
* ``functions`` - column functions shared by the jobs (name cleaning, email
  checks, attribute parsing, SQL function inventory).
* ``streaming`` - Structured Streaming jobs over the run log and uploads.
* ``jobs``      - the data jobs of the service: profiling uploads, people
  history, run monitoring, lineage and the template catalog.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
