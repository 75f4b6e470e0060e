"""Text corpus preparation for language model training: scanning, filtering, deduplication, mixing and packing.

The rest of the library does not depend on this package. It requires the ``llm`` extra.
"""
