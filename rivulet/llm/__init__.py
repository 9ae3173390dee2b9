"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings) and
a function of ``(spark, folder)`` that applies it to the whole table:

    exact_dedup       equal texts, decided in radix tries
    ngram_join        near duplicates by word-shingle overlap
    substring_dedup   long repeated passages from suffix arrays
    language_id       languages from bit-sliced n-gram filters
    toxicity          ordinal severity regression
    personal_data     personal data spans, scored by boosted trees
    mixing            source mixing to target weights
    byte_bpe          byte-level BPE encoding and decoding
    token_store       token ids in ORC files
    vector_search     exact top-k search with segment bounds
    spelling_variants words one edit apart, from k-d trees over letter counts
    prefix_trie       conversations that begin alike, from one ROLLUP over turns
    warc              web archives, with a reader that salvages damaged files
"""
