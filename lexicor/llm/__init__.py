"""Training-data operators: filters, de-duplication, packing and token storage for text corpora."""
