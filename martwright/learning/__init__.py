"""Models trained on the marts. Each trains on its full dataset and is deterministic."""
