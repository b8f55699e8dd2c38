"""Multi-step jobs composed from operators: reports, feature preparation, segmentation, training."""
