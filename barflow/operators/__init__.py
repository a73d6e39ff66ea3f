"""DataFrame transforms: response gates, message codecs, bar typing, indicators, chart
datasets and reports.  Each takes and returns DataFrames and runs as Spark SQL."""
