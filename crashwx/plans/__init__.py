"""End-to-end plans composed from the operators: reading preparation and crash enrichment."""
