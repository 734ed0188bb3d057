"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text`` (for vectors: ``vec_id``, ``embedding`` and ``label``) and read
no other columns unless documented. Extra columns are therefore safe whatever their names, and empty input produces an
empty result.

``licenses``              licence notice detection using MinHash bands over text windows
``near_duplicates``       near-duplicate clustering using ProbMinHash
``language_model``        n-gram scoring using a weighted backoff automaton
``embedding_duplicates``  clustering of similar embeddings using collision counting
``token_files``           storage of token ids in Huffman-coded files
``repeated_spans``        repeated span removal using a column-wise Burrows-Wheeler transform
``language_id``           language identification using a hierarchy of linear support vector machines
``secret_scan``           credential detection based on how many owners share each candidate
``packing``               training sequence packing for multiple context sizes
``decontamination``       detection of benchmark questions, including variants with different numbers, names and units
``filter_audit``          removals per filter under every ordering, using difference arrays over permutation ranks
``quality``               quality scoring using compression dictionaries of high- and low-quality text
``vector_codes``          product quantisation, with norm-of-sum bounds to prune distance computations
``queries``               entry points that run each operator on a directory of tables
"""
