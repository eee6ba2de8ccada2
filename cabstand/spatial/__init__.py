"""Neighbour search and clustering of pickup and dropoff points."""
