"""weft: text, sparse-matrix, link-ranking and recommendation jobs as Spark DataFrame plans.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.  Multi-stage jobs (the ones that write
intermediate folders, resume after a stop, or keep streaming state) take their
output locations as arguments.
"""

__version__ = "0.1.0"
