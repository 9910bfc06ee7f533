"""Geospatial and graph analysis of the transit network: proximity, connectivity and routing."""
