"""Writers: the keyed topic, the message archive, the raw document landing and the
queryable bar tables.  Each takes its location as an argument and returns what it wrote
read back, so callers can check a write without trusting it."""
