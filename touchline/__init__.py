"""touchline: football match event analytics on Apache Spark.

The package turns captured match event logs and match documents into typed
DataFrames and computes the match feeds from them: shot and card alerts, pass
commentary, running and current scores, and spells of sustained attacking
pressure.  Every operator is a function from DataFrame to DataFrame, so the
same code serves batch jobs over whole logs and Structured Streaming queries.

Layout:
    functions/  column expressions: schemas, constants, clocks, messages
    sources/    readers and writers: logs, match documents, reader commits
    operators/  the data work: decoding, feeds, score, pressure, reports
    plans/      whole jobs over a folder of tables, one function per result
    streaming/  continuous readers with checkpointed state
"""

__version__ = "0.1.0"
