"""tidepool: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   – readers for line files, record containers and streams.
* ``functions`` – column expressions that decode raw text records.
* ``operators`` – reusable DataFrame -> DataFrame building blocks.
* ``plans``     – complete jobs, each taking ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming jobs over replayable sources.
"""

__all__ = ["session"]
