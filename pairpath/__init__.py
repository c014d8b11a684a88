"""Co-rating analysis and shortest routes on Spark DataFrames."""
