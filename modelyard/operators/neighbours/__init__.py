"""Nearest-neighbour search over dense vectors and sparse matrices, and neighbour-based recommendations."""
