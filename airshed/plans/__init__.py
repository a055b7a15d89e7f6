"""DataFrame transformations that implement the exposure method, from raw data to map layers."""
