"""Operators that prepare a text corpus for training language models.

====================  ==========================================================================
``url_filter``        Allowlist and blocklist rules, with a logistic model for unmatched URLs
``html_extraction``   Main-content extraction based on text density per line
``quality``           Quality scoring learned from trusted and unlabelled documents
``minhash``           Compact signatures that estimate the overlap of two documents
``simhash``           Near-duplicate clustering
``suffix_trees``      Word-level deduplication of passages found in an earlier document
``suffix_sort``       Byte-level deduplication of substrings found earlier in the corpus
``decontamination``   Benchmark overlap detection that tolerates some word substitutions
``secret_scan``       Detection and redaction of credentials and high-entropy tokens
``packing``           Packing into fixed-length training sequences
====================  ==========================================================================

Each operator reads only the columns it specifies. ``queries`` applies the operators to a directory
of tables. No other threadmill module imports this package.
"""
