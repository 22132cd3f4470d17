"""Text corpus preparation for language model training.

=================== ======================================================================
Module              Purpose
=================== ======================================================================
``html_extraction`` Extracts the main text from web pages
``quality_rules``   Learns and applies interpretable rules that filter low-quality text
``lm_scoring``      Scores texts with an attention model trained on the corpus
``secret_scans``    Detects and redacts credentials
``license_scans``   Identifies licenses mentioned or quoted in texts, and their terms
``lexical_search``  Indexes a corpus and ranks all documents for each query in a batch
``jaccard_join``    Clusters near-duplicate texts by word n-gram Jaccard similarity
``embedding_dedup`` Clusters near-duplicate vectors by cosine similarity
``whitening``       Transforms vectors into uncorrelated components of equal variance
``mixing``          Samples sources to target weights and splits them into shuffled shards
``chat_format``     Renders conversations as token ids with loss masks
``sentence_pieces`` Encodes and decodes text with a SentencePiece vocabulary
``token_files``     Writes token ids as searchable binary shards
=================== ======================================================================

The remaining modules are helpers for these. Nothing outside this package depends on it.
"""
