"""Column expressions for dates, global keys, parsing and hashing. All run in the JVM, without Python UDFs."""
