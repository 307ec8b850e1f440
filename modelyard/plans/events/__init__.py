"""App event sequences: vocabulary, training arrays and the tag classifier."""
