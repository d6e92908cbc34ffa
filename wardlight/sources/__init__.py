"""I/O for source data, the warehouse, published outputs and shared scratch space."""
