"""Whole jobs over a data folder: each function takes (spark, data_dir) and
returns a lazy DataFrame with the columns its docstring names."""
