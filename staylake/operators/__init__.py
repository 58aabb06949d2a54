"""Relational operators: projections, filters, joins, rollups, top-k, sketches and change merging."""
