"""Operations that prepare text, pages and embeddings for model training.

Each module holds one operator with its own interface, and a thin job of
``(spark, root)`` that applies it to a whole table of ``root``:

* ``quality``     -- attention-based quality classifier.
* ``url_filter``  -- allow and block lists kept in a Bloom filter cascade.
* ``set_join``    -- near-duplicate documents by exact Jaccard similarity.
* ``mixing``      -- weighted fair queueing of sources to a token budget.
* ``passages``    -- removal of word windows that other documents repeat.
* ``warc``        -- web archives with one gzip member per record and an index.
* ``language``    -- language identification from hashed subwords.
* ``packing``     -- first-fit decreasing packing of token sequences.
* ``vector_join`` -- near-duplicate embeddings by cross-polytope hashing.
* ``rules``       -- short-circuit cascade of text quality rules.
* ``manifest``    -- Merkle tree over all rows, with a proof for each.
* ``nearest``     -- nearest neighbours by an inverted multi-index.
* ``spelling``    -- spelling variants by a bit-sliced position index.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""
