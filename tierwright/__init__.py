"""Sales-force tiering and web-shop order processing on Apache Spark."""
