"""The warehouse jobs, each a function from input tables to a DataFrame."""
