"""End-to-end pipelines for data preparation, tuning and training, validation, and reporting."""
