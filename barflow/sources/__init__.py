"""Readers: stored tables, the message topic (Kafka or its file stand-in) and the quote
provider."""
