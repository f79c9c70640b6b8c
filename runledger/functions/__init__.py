"""Row-level column expressions. All run in the JVM except gzip decompression and property reference resolution."""
