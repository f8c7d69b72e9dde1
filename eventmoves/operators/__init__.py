"""DataFrame to DataFrame building blocks of the move analysis."""
