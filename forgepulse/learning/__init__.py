"""Models trained on the event history: classification, segmentation, and trend and effect estimation."""
