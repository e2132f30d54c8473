"""Column-level building blocks: JSON shape tests and local-time conversions."""
