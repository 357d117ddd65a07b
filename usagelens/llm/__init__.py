"""Preparation of text and web corpora for training language models.

Each module holds one operator with a DataFrame interface:
    bit_sliced_search   exact top-k inner-product search over a bit-sliced index
    piece_codec         SentencePiece encoding and decoding with a bounded window
    language_id         language identification with Kneser-Ney character models
    warc_archive        WARC archives in which repeated payloads become revisits
    url_templates       URL filtering by per-host path templates and rules
    decontamination     removal of benchmark passages from documents
    near_duplicates     near-duplicate documents by SuperMinHash signatures
    repeated_passages   removal of long byte strings that occur more than once
    quality_network     text quality scored by a small byte-level network
    personal_data       detection and redaction of personal data
    linked_secrets      secrets, and credentials whose parts stand apart
    orchard_clusters    centroid clustering with Orchard's nearest-centroid search
    token_alignment     alignment of two tokenizers' tokens of the same texts

``queries`` applies each of them to the tables of a data folder.  Operators that
run Python on executors need this package on the executors' PYTHONPATH.
"""
