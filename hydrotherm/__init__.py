"""Climate and flood analytics on Spark.

Daily weather-station readings and an archive of large floods become
temperature trends per station, country, grid cell and the world, flood
counts by cause, country, year and cell, their correlation, and a
boosted-tree flood classifier on lagged cell temperatures.
"""

__version__ = "0.1.0"
