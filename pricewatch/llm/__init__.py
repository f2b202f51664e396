"""Preparing text corpora for language-model training: Spark jobs over documents and pages."""
