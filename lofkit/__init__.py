"""lofkit: density-based outlier scoring (Local Outlier Factor) on Spark DataFrames.

Rows become feature vectors, neighbours are found exactly (tiled distance kernel) or with
p-stable locality-sensitive hashing, and k-distances, reachability densities and LOF scores
are computed with joins and aggregations over an edge table.
"""

__version__ = "0.1.0"
