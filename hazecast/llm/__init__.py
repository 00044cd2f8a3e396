"""Operations on a text corpus for training language models.

Each module is one operation with its own interface on DataFrames:

- ``topk``       exact top-k vector search with block pruning
- ``simhash``    near-duplicate groups by SimHash fingerprints
- ``codes``      token ids in directly addressable files
- ``subwords``   quality classifier on learned subword embeddings
- ``secrets``    secret scan with character Markov models
- ``quality``    quality rules with a calibrated n-gram regression
- ``byte_bpe``   byte-level BPE encoding and decoding
- ``toxicity``   toxic passages by maximum-scoring segments
- ``language``   language identification by a recurrent network over bytes
- ``packing``    packing token sequences into fixed windows
- ``filter_audit``    what text filters remove together and alone
- ``hard_negatives``  hard negatives for contrastive training, with R-trees
- ``personal_data``   personal data by patterns and boosted trees

``queries`` applies them to a folder of tables.
"""
