"""covergrid: mobile-network coverage analysis on Spark.

Joins cell-tower points with speed-test tile polygons, counts cells per tile,
measures distances to the nearest cell of a technology and publishes map
layers, all as DataFrame operations that scale from one island to the world.
"""

__version__ = "0.1.0"
