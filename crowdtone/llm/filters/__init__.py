"""Quality and toxicity filters for training documents."""
