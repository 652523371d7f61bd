"""DataFrame -> DataFrame operators: readings, temperature levels, geography, floods, features, model."""
