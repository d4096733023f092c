"""Readers and writers: declared table schemas, the serving store with versioned tables, and Kafka options."""
