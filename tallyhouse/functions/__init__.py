"""Column expressions shared by every layer. They use only built-in Spark functions."""
