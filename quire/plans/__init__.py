"""Jobs: each reads the service's tables below a root folder and returns a DataFrame."""
