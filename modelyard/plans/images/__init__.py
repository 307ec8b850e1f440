"""Image pipelines: ingestion, transformations, collages and inference with pretrained networks."""
