"""Operators for preparing training text: deduplication, quality and toxicity
scoring, decontamination, packing and binary corpora, each a Spark job."""
