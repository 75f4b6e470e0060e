"""Generic DataFrame operators, independent of the billing domain and the storage layer."""
