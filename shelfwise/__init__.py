"""shelfwise: Spark jobs that label, audit and categorise product catalogs.

The library turns raw catalog exports and text corpora into labelled
training data, segments mixed Chinese and Latin product text with a
dictionary, builds hashed TF-IDF features, trains multinomial naive Bayes
classifiers with Spark ML, and uses them to flag wrong categories and fill
in missing ones.  Every step is a DataFrame job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
