"""Object detectors and batch inference on images within Spark tasks."""
