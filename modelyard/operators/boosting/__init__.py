"""Gradient-boosted trees for binary classification, with a choice of three training methods.

* ``regional`` trains on all examples. All trees share their top splits, and each resulting region is boosted
  in its own task. This takes only a few jobs at any depth, which suits the standard refresh.
* ``distributed`` trains on all examples. Spark bins and counts them, and MLlib's ``GBTClassifier`` runs one
  job over all partitions per level of each tree. This takes 1,200 jobs for 200 trees of depth 6 and 4,000
  at depth 20, which suits shallow trees whose splits should all be unconstrained.
* ``sampled`` trains on a stratified sample of at most ``max_examples``. Each configuration is boosted on the
  sample's counts in its own task, which suits a hyperparameter search over hundreds of configurations.

All methods produce the same model type. Scoring, validation and the node audit cover every row.
"""
