"""weft: DataFrame jobs for a tailor shop, a theatre box office, a weather feed and their graphs.

Every public function takes DataFrames (or a SparkSession and a table folder) and returns
DataFrames; nothing runs until the caller acts on the result.
"""

__all__ = ["session"]
