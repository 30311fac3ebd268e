"""Text corpus preprocessing for language model training.

=====================  =======================================================================
``token_counts``       Exact token counts per document
``sanitising``         Masking of PII and the terms that could reveal it
``licenses``           License detection using ordered signature rules
``toxicity``           Toxic spans and document scores from a conditional random field
``exact_dedup``        Exact deduplication by hash, verified byte by byte
``near_dedup``         Near-duplicate detection by bottom-k sketches, verified on full sets
``line_dedup``         Removal of lines within a small edit distance of an earlier line
``embedding_dedup``    Embedding deduplication by cosine similarity
``mixing``             Temperature-based source reweighting within a token budget
``packing``            Packing of token chunks into training sequences
=====================  =======================================================================

Each operator takes a DataFrame and returns it with additional columns. Input columns pass through
unless an output column of the same name replaces them. Null text is treated as empty, and an empty
input produces an empty result. ``queries`` applies each operator to a folder of tables.

Nothing else in the library depends on this package.
"""
