"""Storage and transport: table folders, versioned tables, brokers and the Avro wire format."""
