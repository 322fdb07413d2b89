"""DataFrame -> DataFrame building blocks.  Column names are arguments; no operator knows a dataset."""
