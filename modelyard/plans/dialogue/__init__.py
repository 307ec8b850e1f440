"""Question and answer pairs: vocabulary, training examples, decoding and training metrics."""
