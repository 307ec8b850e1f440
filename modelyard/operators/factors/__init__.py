"""Biased matrix factorisation (Koren, Bell and Volinsky, 2009).

A rating is predicted as the dot product of the user and item factors, plus user, item and global biases.
Training minimises the sum of squared errors on observed ratings, with L2 regularisation of strength
``penalty`` on all weights except the global bias. MLlib's ALS has no bias terms and scales its regularisation
by rating counts, so it optimises a different objective.
"""
