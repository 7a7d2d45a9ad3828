"""Table jobs. Each job takes a mapping of input DataFrames (and an as-of
date where the rule needs one) and returns a lazy DataFrame; ``run_*``
functions read the inputs from a folder of Parquet tables."""
