"""Text preprocessing for LLM training: scanning, filtering, deduplication, mixing and packing.

Documents are rows with `doc_id` and `text` columns. Null text is always treated as an empty string,
and a word is a sequence of characters other than space, tab, LF, VT, FF and CR.
"""
