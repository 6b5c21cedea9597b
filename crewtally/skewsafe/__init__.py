"""General-purpose DataFrame operations that keep tasks balanced under data skew."""
