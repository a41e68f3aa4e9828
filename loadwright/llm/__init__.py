"""Prepare text for language-model training: archive, extract, filter, deduplicate and pack.

Operators take a DataFrame of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`).
Null text is treated as an empty string. `jobs` applies each operator to a folder of tables.
"""
