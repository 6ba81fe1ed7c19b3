"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface (texts, spans or
files in and out) and the query that applies it to a whole table:

* ``quality_rules``   -- rejects documents by cutoffs with a proven limit on
  wrongly rejected good ones
* ``quality_model``   -- a sparse ensemble of rules scoring text quality
* ``toxicity``        -- clause grammar scoring abusive text
* ``near_duplicates`` -- groups documents whose word shingles overlap
* ``passages``        -- removes passages already seen in earlier documents
* ``decontaminate``   -- finds benchmark text inside documents
* ``pseudonyms``      -- replaces personal data by values of the same format
* ``pieces``          -- encodes text as vocabulary pieces and decodes it
* ``warc``            -- writes web archives and assembles captures again
* ``sharding``        -- places documents on a ring of shards with equal loads
* ``vector_codes``    -- compresses embedding vectors to codes of fitted codebooks
* ``manifest``        -- one digest for a whole table, and proofs for single rows
* ``token_files``     -- writes token ids in compact files and reads them back

``words`` is the tokenizer they share and ``tables`` reads and stores data.
"""
