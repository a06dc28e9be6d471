"""Machine learning models trained on warehouse data. Each trains only on rows before its cutoff."""
