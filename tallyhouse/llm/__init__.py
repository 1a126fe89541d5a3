"""Training data preparation for language models.

* Cleaning: ``html_extraction``, ``language_id``.
* Deduplication and leakage: ``fingerprints``, ``line_dedup``, ``near_dedup``, ``decontamination``.
* Tokenization and output: ``token_counts``, ``packing``, ``token_files``, ``sharding``.
* Resumable pipelines: ``stages``.

Document DataFrames have a bigint ``doc_id`` and a string ``text``; either may be null or
duplicated. When an operator passes other input columns through, they may have any names and are
left unchanged, except that an output column overwrites an input column of the same name.
"""
