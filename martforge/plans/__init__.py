"""Jobs of the warehouse, each a plan of DataFrame operators."""
