"""DataFrame-to-DataFrame transformations; batch and streaming alike unless noted."""
