"""Preparation of text corpora for language-model training: filters, scans, scores and packing on Spark."""
