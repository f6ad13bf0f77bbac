"""Preprocessing of text corpora, conversations and embeddings for language model training.

=====================  =========================================================================
``quality``            scores documents with a calibrated kernel classifier
``simhash``            clusters near-duplicate documents
``substring_dedup``    removes substrings that already appear in an earlier document
``embedding_dedup``    clusters near-duplicate embeddings
``pii``                detects and redacts personally identifiable information
``mixing``             interleaves sources according to target weights
``chat``               repairs conversation role sequences and applies a chat template
``bpe``                encodes and decodes texts of any length
``token_files``        writes and reads compressed token ids
``neighbours``         indexes vectors for nearest-neighbour search
``queries``            provides a predefined report for each module above
=====================  =========================================================================

Nothing else in the library depends on this package.
"""
