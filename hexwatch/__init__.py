"""hexwatch: space-time hotspot analytics on Spark.

Cleans located, timestamped incidents, counts them per hexagon cell and
week, labels emerging hotspots, tests for near-repeat clustering with a
distributed Knox permutation test and publishes map layers.
"""

__version__ = "0.1.0"
