"""Training-data operators over tables of documents, web addresses and vectors."""
