"""capturelake: Spark jobs for chunked capture ingest, cell-store rebuilds and packet analysis.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch reads and Structured Streaming.
Python runs on executors only where a record format must be walked byte by byte
(classic pcap files, Avro containers, TCP byte streams).
"""

__version__ = "0.1.0"
