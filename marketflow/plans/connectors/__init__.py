"""Extract database tables to topics and transform the records in transit."""
