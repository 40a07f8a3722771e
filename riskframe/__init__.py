"""Fraud analytics for payment logs on Apache Spark.

The packages build on each other in this order:

``functions``  column expressions
``operators``  DataFrame transformations and their fitted statistics
``sources``    readers and writers
``ml``         model recipes, training and tuning on MLlib
``jobs``       batch workflows that write their results to an output path
``streaming``  restartable Structured Streaming jobs
``plans``      named queries over a directory of tables
``cli``        the command-line interface

``llm`` is separate: it prepares text corpora, and no other package imports it.
"""

__version__ = "0.1.0"
