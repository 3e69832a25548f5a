"""Readers and writers: raw exports, panels, feature lines, GeoJSON and versioned tables."""
