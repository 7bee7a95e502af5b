"""postsift: Spark jobs for labelled text tables.

Validate a raw ``(text, label)`` corpus, clean and deduplicate it, split it
three ways with exact per-class quotas, build TF-IDF and lexicon-sentiment
features, train a class-balanced one-vs-rest linear SVM, evaluate it, and
score new text in batch or as a stream.
"""

__version__ = "0.1.0"
