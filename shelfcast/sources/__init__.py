"""Input schemas, readers and the warehouse that stores all output tables."""
