"""Jobs and reports composed from the operators. They take DataFrames and output paths."""
