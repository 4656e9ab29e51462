"""marketlens: Spark jobs that turn marketplace vendor exports into report tables.

The package is organised by role:

* ``functions`` -- column expressions (measure parsing, dates, text).
* ``sources``   -- declared raw schemas, readers and writers.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the jobs of each subject area, composed from operators.
* ``streaming`` -- incremental versions of jobs on Structured Streaming.
"""

__version__ = "0.1.0"
