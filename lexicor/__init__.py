"""lexicor: multilingual text analytics on Spark.

Reads a library of text files (or a table of delivered files), tokenises each
document, removes the stop words of its own language, weights terms by TF-IDF,
builds a sorted vocabulary and sparse document vectors, fits LDA topic models
and writes topic reports.  Every step is a DataFrame operation, so the corpus
stays distributed from the scan to the model input.
"""

__version__ = "0.1.0"
