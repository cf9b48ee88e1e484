"""confsmith: bulk rendering and auditing of cluster configuration files on Spark.

Lab accounts answer a setup questionnaire (master host, second host, workers,
port range).  The answers fill line-addressed template files that are later
collected back from the lab nodes.  This library turns those tables into
typed parameters, rendered configuration files, drift and audit reports,
streaming state and approximate summaries, using Spark DataFrame plans.

Sub-packages:

* ``sources``   - table schemas and readers, template archive unpacking.
* ``functions`` - Column-level helpers (line splitting, literal first-match
  replacement, white-space handling).
* ``operators`` - reusable DataFrame operators (line patching, template
  rendering, trimming, assembling and appending lines, latest-row selection,
  graph components, similarity search).
* ``plans``     - the named jobs, each a function of a SparkSession and a
  table folder returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``sinks``     - writers: per-account folders and merge into stored tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Task-side helpers (archive unpacking, XML checks, diffs) are shipped with
# the task by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
