"""Preparing text corpora for language-model training: deduplication, decontamination,
filtering, redaction, sharding and packing of document tables."""
