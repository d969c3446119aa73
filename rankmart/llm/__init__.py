"""Preparing text corpora for language-model training: filters, deduplication, masking, encoding,
packing and web archives, each as Spark jobs over whole tables."""
