"""Transform sources with any schema into a model's entity, attribute and record tables."""
