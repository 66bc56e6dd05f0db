"""Jobs that approximate results with sketches, samples and models where exact computation is too expensive."""
