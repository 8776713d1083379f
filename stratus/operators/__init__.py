"""DataFrame -> DataFrame steps: cleaning, rollups, features, joins and dashboard views."""
