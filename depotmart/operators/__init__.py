"""DataFrame transformations from raw sheets to the star schema and its demand time series."""
