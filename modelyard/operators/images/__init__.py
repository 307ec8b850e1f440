"""Operators for DataFrames of images and their neural network activations.

An image is stored as ``height``, ``width``, ``channels`` and ``pixels``, with bytes in row-major HWC order.
Sizes, positions and random samples are column expressions; only pixel data is processed in NumPy.
"""
