"""Operators for preparing language-model training data, each a Spark job.

Web archives, URL rules, quality scores, document fingerprints, page text,
byte-pair tokens, chat templates, near duplicates, repeated passages and
benchmark contamination.  `registrar.llm.plans` holds one job per operator
over the tables of a folder.
"""
