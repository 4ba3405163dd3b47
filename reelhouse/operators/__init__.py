"""Domain-agnostic DataFrame transformations that tolerate data skew."""
