"""Sources: the given tables, landed rate-service responses and staging."""
