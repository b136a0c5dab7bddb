"""Readers and writers: message sources, capture folders, cell tables, Parquet and Avro."""
