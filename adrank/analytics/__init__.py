"""Reports on traffic, data quality and ranking performance."""
