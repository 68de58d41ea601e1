"""Jobs: each reads the service's tables from a data folder and returns a DataFrame."""
