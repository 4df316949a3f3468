"""tickcast: market-quote analytics on Apache Spark.

The library keeps every symbol's quotes in one table and expresses each step of
a quote-forecasting application -- cleaning, rolling features, per-symbol model
training and scoring, trade signals, dashboard reports and streaming ingest --
as Spark DataFrame jobs partitioned by symbol.

Layout:

* ``tickcast.sources``   readers, decoders and writers of the quote tables
* ``tickcast.functions`` column expressions (signals, calendars, labels)
* ``tickcast.operators`` DataFrame -> DataFrame building blocks
* ``tickcast.models``    per-symbol model kernels run inside grouped tasks
* ``tickcast.plans``     complete jobs over a folder of tables
* ``tickcast.streaming`` Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
