"""Catalog access, delimited input, result sinks and the month-laid-out feature store."""
