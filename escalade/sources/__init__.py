"""Sources, sinks and the session catalog: Avro exports, document
collections, Parquet tables and the views they are registered under."""
