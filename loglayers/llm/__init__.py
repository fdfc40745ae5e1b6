"""Preparing text corpora for language-model training: near duplicates, quality,
mixing, sharding, packing, archives, address rules and exact vector search.

``loglayers.llm.jobs`` holds the ready-to-run jobs over stored tables; each
operator module works on any DataFrame.
"""
