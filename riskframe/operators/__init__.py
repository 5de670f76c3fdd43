"""Generic relational building blocks; none of them knows a credit column."""
