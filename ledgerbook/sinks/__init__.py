"""Writers for marts, logs and external databases."""
