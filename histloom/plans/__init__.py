"""Jobs composed from the operators: the load, its variants and the reports."""
