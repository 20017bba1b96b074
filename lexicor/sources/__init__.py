"""Inputs and outputs: delivered files, library folders, stop words and result CSVs."""
