"""DataFrame -> DataFrame operators of the bank analytics layer."""
