"""DataFrame operators: selections, aggregates, joins, parsing and clustering."""
