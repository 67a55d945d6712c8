"""Sources and sinks: directories, stored tables, Kafka topics and synthetic data generators."""
