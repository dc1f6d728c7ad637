"""Jobs over a data folder: each takes ``(spark, folder)`` plus parameters and
returns a lazy DataFrame."""
